-- uses: carried_limits, mill_thresholds
WITH holds AS (
    SELECT n_molino, ts, value, hl,
           least(lead(ts, 1, ts) OVER (PARTITION BY n_molino ORDER BY ts), ts + INTERVAL 30 MINUTE) AS until,
           CASE WHEN hl IS NULL OR hl <= 0 THEN 'no_limit'
                WHEN value <= threshold THEN 'stopped'
                WHEN value >= hl * 0.9 THEN 'near_limit'
                ELSE 'headroom' END AS state
    FROM carried_limits LEFT JOIN mill_thresholds USING (n_molino)
    WHERE value >= 0
), parts AS (
    SELECT *, (epoch_us(least(until, loss_date + INTERVAL 1 DAY))
               - epoch_us(greatest(ts, loss_date::TIMESTAMP))) / 36e8 AS hours
    FROM (SELECT *, unnest([ts::DATE, ts::DATE + 1]) AS loss_date FROM holds)
)
SELECT n_molino, loss_date, state, sum(hours) AS held_hours, sum(hours * value) AS tonnes,
       sum(hours * greatest(hl - value, 0)) FILTER (state <> 'no_limit') AS lost_tonnes
FROM parts
WHERE hours > 0
GROUP BY n_molino, loss_date, state
