-- uses: latest_run_per_slot
SELECT * FROM latest_run_per_slot
