-- uses: distinct_runs
SELECT run_at, a.created_at AS implemented_at
FROM distinct_runs
LEFT JOIN (SELECT DISTINCT created_at FROM recom_implemented) a ON a.created_at = run_at
ORDER BY run_at
