-- uses: lookahead_join
SELECT slot, n_molino, time_bucket(INTERVAL 1 HOUR, ts) AS block_start,
       count(*) AS n_readings, avg(value) AS mean_tph, avg(hl) AS mean_hl
FROM lookahead_join
GROUP BY ALL
