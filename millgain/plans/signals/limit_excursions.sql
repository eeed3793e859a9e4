-- uses: signal_points
WITH instants AS (
    SELECT signal.tag, signal.ts, signal.value, min(low.least_value) AS ll, max(high.value) AS hl
    FROM signal_points signal
    JOIN limits_tags entry ON entry.tag = signal.tag
    LEFT JOIN signal_points low ON low.tag = entry.tagll AND low.ts = signal.ts
    LEFT JOIN signal_points high ON high.tag = entry.taghl AND high.ts = signal.ts
    GROUP BY ALL
), sided AS (
    SELECT *, CASE WHEN value > hl THEN 'above' WHEN value < ll THEN 'below' END AS side,
           row_number() OVER (PARTITION BY tag ORDER BY ts)
           - row_number() OVER (PARTITION BY tag, side ORDER BY ts) AS stretch
    FROM instants
    WHERE ll IS NOT NULL AND hl IS NOT NULL
)
SELECT tag, min(ts) AS first_ts, max(ts) AS last_ts, side, count(*) AS n_instants,
       max(if(side = 'above', value - hl, ll - value)) AS peak_excess
FROM sided
WHERE side IS NOT NULL
GROUP BY tag, side, stretch
