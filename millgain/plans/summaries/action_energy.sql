-- uses: first_actions, signal_points, mill_thresholds
WITH grinding AS (
    SELECT n_molino, feed.ts, feed.value AS tph, power.value AS kw
    FROM mill_thresholds
    JOIN signal_points feed USING (tag)
    JOIN signal_points power ON power.tag = replace(feed.tag, '.FEED', '.POWER') AND power.ts = feed.ts
    WHERE feed.value > threshold AND power.value > 0
), earlier AS (
    SELECT slot, n_molino, sum(kw) / sum(tph) AS baseline_kwh_per_tonne
    FROM first_actions JOIN grinding USING (n_molino)
    WHERE ts BETWEEN run_at - INTERVAL 1 HOUR AND run_at
    GROUP BY ALL
), later AS (
    SELECT slot, n_molino, sum(kw) / sum(tph) AS response_kwh_per_tonne
    FROM first_actions JOIN grinding USING (n_molino)
    WHERE ts BETWEEN action_at AND action_at + INTERVAL 1 HOUR
    GROUP BY ALL
)
SELECT *, response_kwh_per_tonne / baseline_kwh_per_tonne AS energy_ratio
FROM earlier JOIN later USING (slot, n_molino)
