-- uses: valid_readings, signal_points
-- The rows that operating_regimes groups.
SELECT n_molino, time_bucket(INTERVAL 1 HOUR, v.ts) AS hour_start,
       sum(v.value) / sum(hl) AS load_ratio, sum(power.value) / sum(v.value) AS kwh_per_tonne
FROM (SELECT DISTINCT * FROM valid_readings WHERE hl > 0) v
JOIN mills USING (n_molino)
JOIN signal_points power ON power.tag = replace(mills.tag, '.FEED', '.POWER') AND power.ts = v.ts
GROUP BY 1, 2
