-- uses: slot_calendar, valid_readings
-- Every mill's throughput in the hour up to each chosen run, whether or not it acted.
SELECT slot, n_molino, avg(tph) AS baseline, sum(tph * n) / sum(n) AS plain_mean
FROM (
    SELECT slot, n_molino, avg(value) AS tph, count(*) AS n
    FROM slot_calendar JOIN valid_readings ON ts BETWEEN run_at - INTERVAL 1 HOUR AND run_at
    GROUP BY slot, n_molino, time_bucket(INTERVAL 15 MINUTE, ts)
)
GROUP BY ALL
