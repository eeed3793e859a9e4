-- uses: mill_gain, valid_readings
WITH moved AS (
    SELECT slot, n_molino, run_at - INTERVAL 24 HOUR AS run_at, action_at - INTERVAL 24 HOUR AS action_at
    FROM mill_gain
), buckets AS (
    SELECT slot, n_molino, avg(value) AS tph, avg(hl) AS hl
    FROM moved JOIN valid_readings USING (n_molino)
    WHERE ts BETWEEN run_at - INTERVAL 1 HOUR AND run_at
    GROUP BY slot, n_molino, time_bucket(INTERVAL 15 MINUTE, ts)
), baselines AS (
    SELECT slot, n_molino, avg(tph) AS baseline, avg(hl) AS baseline_hl FROM buckets GROUP BY ALL
), blocks AS (
    SELECT slot, n_molino, avg(value) AS tph
    FROM moved JOIN valid_readings USING (n_molino)
    WHERE ts BETWEEN action_at AND action_at + INTERVAL 1 HOUR
    GROUP BY slot, n_molino, time_bucket(INTERVAL 1 HOUR, ts)
), placebos AS (
    SELECT slot, n_molino, sum(tph - baseline) AS placebo
    FROM baselines JOIN blocks USING (slot, n_molino)
    GROUP BY ALL
)
SELECT n_molino, count(*) AS n_pairs, avg(gain) AS mean_gain, avg(placebo) AS mean_placebo,
       avg(gain - placebo) AS mean_excess, stddev_samp(gain - placebo) / sqrt(count(*)) AS std_error
FROM mill_gain JOIN placebos USING (slot, n_molino)
GROUP BY n_molino
