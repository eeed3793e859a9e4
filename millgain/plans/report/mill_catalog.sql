-- The catalogue rows of the mills, with their grinding thresholds in tonnes per hour.
SELECT n_molino, tag, tagll, taghl, related_equipment,
       CASE WHEN related_equipment <= 8 THEN 155
            WHEN related_equipment <= 12 THEN 160
            WHEN related_equipment = 13 THEN 700 END AS threshold
FROM mills JOIN limits_tags USING (tag)
