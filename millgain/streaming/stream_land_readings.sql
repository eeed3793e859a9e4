SELECT DISTINCT ts, tag, value FROM input_tags WHERE ts IS NOT NULL AND tag <> '' AND NOT isnan(value)
