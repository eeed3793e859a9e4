-- uses: distinct_runs
SELECT date_trunc('month', run_at)::DATE AS month_start, (hour(run_at) // 4 * 4)::INTEGER AS shift_hour,
       mills.n_molino,
       count(DISTINCT run_at) AS n_runs,
       count(DISTINCT created_at) AS n_logged,
       count(DISTINCT created_at)
           FILTER (NOT coalesce(entre_limites, false) AND updated_at IS NOT NULL) AS n_acted,
       n_acted / n_runs AS adoption_rate
FROM distinct_runs
CROSS JOIN mills
LEFT JOIN recom_implemented a ON a.created_at = run_at AND a.n_molino = mills.n_molino
GROUP BY 1, 2, 3
