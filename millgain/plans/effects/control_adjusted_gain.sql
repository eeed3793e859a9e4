-- uses: mill_gain, first_actions, run_baselines, valid_readings
WITH ratios AS (
    SELECT g.slot, g.n_molino AS actor, v.n_molino, avg(value) / any_value(b.baseline) AS ratio
    FROM mill_gain g
    JOIN valid_readings v ON ts BETWEEN action_at AND action_at + INTERVAL 1 HOUR
    JOIN run_baselines b ON b.slot = g.slot AND b.n_molino = v.n_molino
    GROUP BY ALL
), controls AS (
    SELECT slot, actor, count(*) AS n, avg(ratio) AS control_ratio
    FROM ratios ANTI JOIN first_actions USING (slot, n_molino)
    GROUP BY ALL
)
SELECT slot, n_molino, ratio AS own_ratio, coalesce(n, 0) AS n_controls, control_ratio,
       (ratio - control_ratio) * baseline AS net_tph
FROM mill_gain JOIN ratios USING (slot, n_molino) LEFT JOIN controls USING (slot, actor)
WHERE actor = n_molino
