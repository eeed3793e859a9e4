-- uses: tiered_readings
SELECT CASE WHEN moves THEN 'archive' ELSE 'live' END AS tier, ts::DATE AS reading_date, tag,
       count(*) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts
FROM tiered_readings
GROUP BY ALL
