-- uses: mill_catalog
SELECT n_molino, feed.ts, feed.value, high.value AS hl
FROM input_tags feed
JOIN mill_catalog entry ON entry.tag = feed.tag
JOIN input_tags high ON high.tag = entry.taghl AND high.ts = feed.ts
LEFT JOIN input_tags low ON low.tag = entry.tagll AND low.ts = feed.ts
WHERE feed.value > threshold AND NOT isnan(feed.value) AND NOT isnan(high.value)
