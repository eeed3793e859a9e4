-- uses: carried_limits, mill_thresholds, first_actions, mill_gain
WITH cleaned AS (
    SELECT * FROM carried_limits JOIN mill_thresholds USING (n_molino)
    WHERE hl IS NOT NULL AND value > threshold
), buckets AS (
    SELECT slot, n_molino, avg(value) AS tph, avg(hl) AS hl
    FROM first_actions JOIN cleaned USING (n_molino)
    WHERE ts BETWEEN run_at - INTERVAL 1 HOUR AND run_at
    GROUP BY slot, n_molino, time_bucket(INTERVAL 15 MINUTE, ts)
), baselines AS (
    SELECT slot, n_molino, avg(tph) AS baseline, avg(hl) AS baseline_hl FROM buckets GROUP BY ALL
), blocks AS (
    SELECT slot, n_molino, avg(value) AS tph
    FROM first_actions JOIN cleaned USING (n_molino)
    WHERE ts BETWEEN action_at AND action_at + INTERVAL 1 HOUR
    GROUP BY slot, n_molino, time_bucket(INTERVAL 1 HOUR, ts)
), gains AS (
    SELECT slot, n_molino, if(baseline >= baseline_hl * 0.9, 1, 2) AS cleaned_caso,
           sum(tph - baseline) AS cleaned_gain
    FROM baselines JOIN blocks USING (slot, n_molino)
    GROUP BY ALL
)
SELECT slot, n_molino, caso, gain, cleaned_caso, cleaned_gain
FROM mill_gain FULL JOIN gains USING (slot, n_molino)
