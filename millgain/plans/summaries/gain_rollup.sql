-- uses: mill_gain
SELECT grain, period_start, n_molino, caso, count(*) AS n_scored,
       sum(gain) AS total_gain, avg(gain) AS mean_gain, stddev_samp(gain) AS sd_gain
FROM (
    SELECT *, unnest(['day', 'month', 'all']) AS grain,
           unnest([slot::DATE, date_trunc('month', slot)::DATE, NULL]) AS period_start
    FROM mill_gain
)
GROUP BY grain, period_start, CUBE (n_molino, caso)
