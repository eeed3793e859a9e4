SELECT tag, count(*) AS n_rows,
       count(*) FILTER (hours < 0) AS n_negative,
       count(*) FILTER (hours > 48) AS n_beyond_horizon,
       list(hours ORDER BY hours)[(50 * count(*) + 99) // 100] AS median_hours,
       list(hours ORDER BY hours)[(95 * count(*) + 99) // 100] AS p95_hours,
       max(hours) AS max_hours
FROM (SELECT tag, (epoch_us(received_at) - epoch_us(ts)) / 36e8 AS hours FROM late_tags)
WHERE tag IS NOT NULL AND hours IS NOT NULL
GROUP BY tag
