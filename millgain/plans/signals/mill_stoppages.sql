-- uses: signal_points, mill_thresholds
SELECT n_molino, min(ts) AS stopped_at, max(ts) AS last_low_at,
       last(next_ts ORDER BY ts) AS resumed_at, count(*) AS n_instants
FROM (
    SELECT *, lead(ts) OVER in_order AS next_ts,
           count(*) FILTER (value > threshold) OVER in_order AS stretch
    FROM signal_points JOIN mill_thresholds USING (tag)
    WINDOW in_order AS (PARTITION BY n_molino ORDER BY ts)
)
WHERE value <= threshold
GROUP BY n_molino, stretch
HAVING last_low_at >= stopped_at + INTERVAL 15 MINUTE
