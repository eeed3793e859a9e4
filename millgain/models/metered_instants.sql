-- uses: signal_points
-- The rows that throughput_soft_sensor scores.
SELECT n_molino, power.ts, CASE WHEN feed.value >= 0 THEN feed.value END AS actual_tph
FROM mills
JOIN signal_points power ON power.tag = replace(mills.tag, '.FEED', '.POWER')
JOIN signal_points water ON water.tag = replace(mills.tag, '.FEED', '.WATER') AND water.ts = power.ts
LEFT JOIN signal_points feed ON feed.tag = mills.tag AND feed.ts = power.ts
