-- uses: run_anchors, distinct_runs, valid_readings
WITH anchors AS (
    SELECT * FROM run_anchors SEMI JOIN distinct_runs USING (run_at)
), buckets AS (
    SELECT run_at, n_molino, action_at, avg(value) AS tph, avg(hl) AS hl
    FROM anchors JOIN valid_readings USING (n_molino)
    WHERE ts BETWEEN run_at - INTERVAL 1 HOUR AND run_at
    GROUP BY run_at, n_molino, action_at, time_bucket(INTERVAL 15 MINUTE, ts)
), baselines AS (
    SELECT run_at, n_molino, action_at, avg(tph) AS baseline, avg(hl) AS baseline_hl FROM buckets GROUP BY ALL
), blocks AS (
    SELECT run_at, n_molino, action_at, avg(value) AS tph
    FROM anchors JOIN valid_readings USING (n_molino)
    WHERE ts BETWEEN action_at AND action_at + INTERVAL 1 HOUR
    GROUP BY run_at, n_molino, action_at, time_bucket(INTERVAL 1 HOUR, ts)
)
SELECT baselines.*, if(baseline >= baseline_hl * 0.9, 1, 2) AS caso, sum(tph - baseline) AS gain
FROM baselines JOIN blocks USING (run_at, n_molino, action_at)
GROUP BY ALL
