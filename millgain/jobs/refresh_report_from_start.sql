-- uses: distinct_runs, lookahead_join, baseline_means, report_cells
WITH chosen AS (
    SELECT time_bucket(INTERVAL 4 HOUR, min(run_at) + INTERVAL 30 HOUR) AS start FROM distinct_runs
), numbered AS (
    SELECT *, (epoch_us(ts) - epoch_us(date_trunc('day', min(ts) OVER (PARTITION BY slot, n_molino))))
              // (50 * 60000000::BIGINT) AS block
    FROM lookahead_join
), gains AS (
    SELECT slot, n_molino, caso, sum((mean_tph - baseline) * 50 / 60) AS gain
    FROM (SELECT slot, n_molino, block, avg(value) AS mean_tph FROM numbered GROUP BY ALL)
    JOIN baseline_means USING (slot, n_molino)
    GROUP BY ALL
), cells AS (
    -- The same mills are scored for any block width, so the other cells keep their null or 0.
    SELECT slot, measure_name, coalesce(gains.gain, report_cells.gain) AS gain
    FROM report_cells LEFT JOIN gains USING (slot, n_molino, caso)
    WHERE slot >= (
        SELECT time_bucket(INTERVAL 4 HOUR, min(run_at)) FROM distinct_runs
        WHERE run_at >= (SELECT start FROM chosen)
    )
), fresh AS (
    PIVOT cells ON measure_name IN (
        'caso1mun', 'caso2mun', 'caso1m12', 'caso2m12', 'caso1m11', 'caso2m11',
        'caso1m10', 'caso2m10', 'caso1m9', 'caso2m9', 'caso1m8', 'caso2m8',
        'caso1m7', 'caso2m7', 'caso1m6', 'caso2m6', 'caso1m5', 'caso2m5',
        'caso1m4', 'caso2m4', 'caso1m3', 'caso2m3', 'caso1m2', 'caso2m2',
        'caso1m1', 'caso2m1'
    ) USING max(gain) GROUP BY slot
)
SELECT * FROM stored_report WHERE (slot >= (SELECT start FROM chosen)) IS NOT TRUE
UNION ALL BY NAME
SELECT * FROM fresh
