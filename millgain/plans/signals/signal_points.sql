-- uses: finite_readings
SELECT tag, ts, max(value) AS value, min(value) AS least_value FROM finite_readings GROUP BY tag, ts
