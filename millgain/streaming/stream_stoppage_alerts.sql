-- uses: finite_readings, mill_thresholds
WITH lows AS (
    SELECT n_molino, ts, min(value) AS value,
           ts > lag(ts) OVER (PARTITION BY n_molino ORDER BY ts) + INTERVAL 20 MINUTE AS opens_burst
    FROM finite_readings JOIN mill_thresholds USING (tag)
    WHERE value >= 0 AND value < threshold
    GROUP BY n_molino, ts
)
SELECT n_molino, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_instants,
       min(value) AS min_value
FROM (
    SELECT *, count(*) FILTER (opens_burst) OVER (PARTITION BY n_molino ORDER BY ts) AS burst
    FROM lows
)
GROUP BY n_molino, burst
HAVING n_instants >= 3
