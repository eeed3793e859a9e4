-- uses: run_schedule
SELECT time_bucket(INTERVAL 4 HOUR, run_at) AS slot,
       count(*) AS n_runs,
       count(implemented_at) AS n_implemented,
       max(implemented_at) AS run_at
FROM run_schedule
GROUP BY 1
