-- uses: mill_catalog
SELECT n_molino, ts, related_equipment,
       CASE WHEN value > threshold AND NOT isnan(value) THEN value END AS value
FROM input_tags JOIN mill_catalog USING (tag)
WHERE ts IS NOT NULL
