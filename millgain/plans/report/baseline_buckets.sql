-- uses: lookback_join
SELECT slot, n_molino, time_bucket(INTERVAL 15 MINUTE, ts) AS bucket_start,
       count(*) AS n_readings, avg(value) AS mean_tph, avg(hl) AS mean_hl
FROM lookback_join
GROUP BY ALL
