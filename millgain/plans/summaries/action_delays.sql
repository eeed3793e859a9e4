-- uses: run_anchors
SELECT n_molino, date_trunc('month', run_at)::DATE AS month_start, count(*) AS n_runs,
       count(*) FILTER (delay > 60) AS n_over_hour, avg(delay) AS mean_minutes,
       quantile_cont(delay, 0.5) AS median_minutes, quantile_cont(delay, 0.9) AS p90_minutes
FROM (SELECT *, (epoch_us(action_at) - epoch_us(run_at)) / 60e6 AS delay FROM run_anchors)
GROUP BY 1, 2
