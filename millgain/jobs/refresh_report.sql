-- uses: delete_from, runs_since, gain_report
SELECT * FROM delete_from
UNION ALL BY NAME
SELECT * FROM gain_report
WHERE slot >= (SELECT time_bucket(INTERVAL 4 HOUR, min(run_at)) FROM runs_since)
