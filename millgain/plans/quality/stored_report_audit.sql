-- uses: latest_run_per_slot
WITH per_slot AS (
    SELECT slot, count(*) AS n_rows, count(DISTINCT stored_report) AS n_versions
    FROM stored_report
    GROUP BY slot
), bounds AS (
    SELECT (SELECT min(slot) FROM stored_report) AS earliest, max(slot) AS cutoff
    FROM latest_run_per_slot
), expected AS (
    SELECT unnest(range(time_bucket(INTERVAL 4 HOUR, earliest), cutoff, INTERVAL 4 HOUR)) AS slot, earliest
    FROM bounds
)
SELECT slot, 'no_slot' AS finding, n_rows FROM per_slot WHERE slot IS NULL
UNION ALL
SELECT slot, 'off_grid', n_rows FROM per_slot WHERE slot <> time_bucket(INTERVAL 4 HOUR, slot)
UNION ALL
SELECT slot, if(n_versions = 1, 'repeated', 'conflicting'), n_rows
FROM per_slot WHERE slot IS NOT NULL AND n_rows > 1
UNION ALL
SELECT slot, 'premature', n_rows FROM per_slot WHERE slot >= (SELECT cutoff FROM bounds)
UNION ALL
SELECT slot, 'missing', 0 FROM expected ANTI JOIN per_slot USING (slot) WHERE slot > earliest
