-- uses: first_actions, valid_readings, lookahead_join
WITH buckets AS (
    SELECT slot, n_molino, baseline_minutes, avg(value) AS tph, avg(hl) AS hl
    FROM (SELECT *, unnest([30, 60, 120]) AS baseline_minutes FROM first_actions)
    JOIN valid_readings USING (n_molino)
    WHERE ts BETWEEN run_at - to_minutes(baseline_minutes) AND run_at
    GROUP BY slot, n_molino, baseline_minutes, time_bucket(INTERVAL 15 MINUTE, ts)
), baselines AS (
    SELECT slot, n_molino, baseline_minutes, avg(tph) AS baseline,
           if(avg(tph) >= avg(hl) * 0.9, 1, 2) AS caso
    FROM buckets
    GROUP BY slot, n_molino, baseline_minutes
), blocks AS (
    SELECT slot, n_molino, block_minutes, avg(value) AS tph
    FROM (
        SELECT *, unnest([15, 30, 50, 60, 120]) AS block_minutes,
               date_trunc('day', min(ts) OVER (PARTITION BY slot, n_molino)) AS origin
        FROM lookahead_join
    )
    GROUP BY slot, n_molino, block_minutes, time_bucket(to_minutes(block_minutes), ts, origin::TIMESTAMP)
)
SELECT baseline_minutes, block_minutes, n_molino, caso, count(DISTINCT slot) AS n_scored,
       sum((tph - baseline) * block_minutes / 60) AS total_gain
FROM baselines JOIN blocks USING (slot, n_molino)
GROUP BY ALL
