-- uses: latest_run_per_slot, gain_report
SELECT * FROM stored_report WHERE (slot >= (SELECT min(slot) FROM latest_run_per_slot)) IS NOT TRUE
UNION ALL BY NAME
SELECT * FROM gain_report
