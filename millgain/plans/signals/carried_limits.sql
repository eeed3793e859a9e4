-- uses: signal_points, mill_catalog
SELECT feed.n_molino, feed.ts, feed.value, high.ts AS hl_at, high.hl
FROM (SELECT * FROM signal_points JOIN mills USING (tag)) feed
ASOF LEFT JOIN (
    SELECT n_molino, ts, max(value) AS hl
    FROM signal_points JOIN mill_catalog ON signal_points.tag = taghl
    GROUP BY ALL
) high ON feed.n_molino = high.n_molino AND feed.ts >= high.ts
