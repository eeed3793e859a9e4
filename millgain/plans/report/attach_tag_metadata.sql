SELECT tag, ts, value, tagll, taghl, related_equipment
FROM input_tags JOIN limits_tags USING (tag)
WHERE ts IS NOT NULL
