-- uses: merge_late_readings, mill_catalog, first_actions, mill_gain
WITH corrected AS (
    SELECT n_molino, feed.ts, feed.value, high.value AS hl
    FROM merge_late_readings feed
    JOIN mill_catalog entry ON entry.tag = feed.tag
    JOIN merge_late_readings high ON high.tag = entry.taghl AND high.ts = feed.ts
    LEFT JOIN merge_late_readings low ON low.tag = entry.tagll AND low.ts = feed.ts
    WHERE feed.value > threshold AND NOT isnan(feed.value) AND NOT isnan(high.value)
), buckets AS (
    SELECT slot, n_molino, avg(value) AS tph, avg(hl) AS hl
    FROM first_actions JOIN corrected USING (n_molino)
    WHERE ts BETWEEN run_at - INTERVAL 1 HOUR AND run_at
    GROUP BY slot, n_molino, time_bucket(INTERVAL 15 MINUTE, ts)
), baselines AS (
    SELECT slot, n_molino, avg(tph) AS baseline, if(avg(tph) >= avg(hl) * 0.9, 1, 2) AS caso
    FROM buckets
    GROUP BY slot, n_molino
), blocks AS (
    SELECT slot, n_molino, avg(value) AS tph
    FROM first_actions JOIN corrected USING (n_molino)
    WHERE ts BETWEEN action_at AND action_at + INTERVAL 1 HOUR
    GROUP BY slot, n_molino, time_bucket(INTERVAL 1 HOUR, ts)
), restated AS (
    SELECT slot, n_molino, caso, sum(tph - baseline) AS gain
    FROM blocks JOIN baselines USING (slot, n_molino)
    GROUP BY ALL
)
SELECT slot, n_molino,
       CASE WHEN stored.caso IS NULL THEN 'added'
            WHEN restated.caso IS NULL THEN 'removed'
            ELSE 'changed' END AS kind,
       stored.caso AS old_caso, stored.gain AS old_gain,
       restated.caso AS new_caso, restated.gain AS new_gain
FROM mill_gain stored FULL JOIN restated USING (slot, n_molino)
WHERE stored.caso IS DISTINCT FROM restated.caso
   OR (stored.gain <> restated.gain AND abs(stored.gain - restated.gain) > 0.000001)
