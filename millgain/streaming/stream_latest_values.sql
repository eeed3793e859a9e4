-- uses: finite_readings
SELECT tag, max(ts) AS latest_ts, last(value ORDER BY ts, value) AS latest_value,
       count(*) AS n_readings, max(ts) < max(max(ts)) OVER () - INTERVAL 1 HOUR AS is_stale
FROM finite_readings
GROUP BY tag
