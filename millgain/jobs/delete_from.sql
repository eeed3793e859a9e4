-- uses: scheduled_start
SELECT * FROM stored_report WHERE (slot >= (SELECT start FROM scheduled_start)) IS NOT TRUE
