-- uses: stored_cells
SELECT slot, n_molino, caso, count(DISTINCT gain) AS n_versions,
       CASE WHEN min(gain) = max(gain) THEN min(gain) END AS gain
FROM stored_cells
JOIN (SELECT * FROM mills CROSS JOIN (VALUES (1), (2)) cases(caso))
  ON measure_name = 'caso' || caso || lower(label)
WHERE slot IS NOT NULL AND NOT isnan(gain)
GROUP BY slot, n_molino, caso
