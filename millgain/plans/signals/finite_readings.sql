SELECT * FROM input_tags WHERE tag IS NOT NULL AND ts IS NOT NULL AND isfinite(value)
