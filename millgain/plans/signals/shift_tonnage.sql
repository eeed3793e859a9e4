-- uses: signal_points
WITH holds AS (
    SELECT n_molino, ts, value, time_bucket(INTERVAL 4 HOUR, ts) AS home,
           least(lead(ts, 1, ts) OVER (PARTITION BY n_molino ORDER BY ts),
                 ts + INTERVAL 30 MINUTE) AS until
    FROM signal_points JOIN mills USING (tag)
    WHERE value >= 0
), parts AS (
    SELECT n_molino, slot, value,
           (epoch_us(least(until, slot + INTERVAL 4 HOUR)) - epoch_us(greatest(ts, slot))) / 36e8 AS hours
    FROM (SELECT *, unnest([home, home + INTERVAL 4 HOUR]) AS slot FROM holds)
)
SELECT n_molino, slot, sum(hours) AS covered_hours, sum(hours * value) AS tonnes
FROM parts
WHERE hours > 0
GROUP BY ALL
