-- uses: valid_readings
-- The rows that throughput_forecast scores.
SELECT n_molino, time_bucket(INTERVAL 1 HOUR, ts) AS hour_start, avg(value) AS actual_tph,
       lag(avg(value)) OVER (PARTITION BY n_molino ORDER BY hour_start) AS previous_tph
FROM valid_readings
GROUP BY 1, 2
QUALIFY previous_tph IS NOT NULL
