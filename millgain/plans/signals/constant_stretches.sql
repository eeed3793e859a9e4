-- uses: signal_points
SELECT tag, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_instants, value
FROM (
    SELECT *, row_number() OVER (PARTITION BY tag ORDER BY ts)
              - row_number() OVER (PARTITION BY tag, value ORDER BY ts) AS stretch
    FROM signal_points
)
GROUP BY tag, value, stretch
