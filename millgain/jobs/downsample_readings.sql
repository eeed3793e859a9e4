-- uses: finite_readings
SELECT tag, width_minutes, time_bucket(to_minutes(width_minutes), ts) AS period_start,
       count(*) AS n_readings, avg(value) AS mean_value,
       min(value) AS min_value, max(value) AS max_value,
       first(value ORDER BY ts, value DESC) AS open_value,
       first(value ORDER BY ts DESC, value DESC) AS close_value
FROM finite_readings CROSS JOIN (VALUES (15), (240), (1440)) widths(width_minutes)
GROUP BY 1, 2, 3
