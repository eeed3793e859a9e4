-- uses: mill_catalog
SELECT n_molino, tag, min(threshold) AS threshold
FROM mill_catalog
WHERE threshold IS NOT NULL
GROUP BY n_molino, tag
