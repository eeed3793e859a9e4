-- uses: valid_readings
WITH centred AS (
    SELECT *, time_bucket(INTERVAL 4 HOUR, ts) AS slot,
           median(value) OVER (PARTITION BY n_molino, slot) AS median_value
    FROM (SELECT DISTINCT n_molino, ts, value FROM valid_readings)
)
SELECT n_molino, ts, value, median_value,
       median(abs(value - median_value)) OVER (PARTITION BY n_molino, slot) AS mad
FROM centred
QUALIFY mad > 0 AND abs(value - median_value) > 6 * mad
