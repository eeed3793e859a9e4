-- uses: distinct_runs, scheduled_start
SELECT run_at FROM distinct_runs WHERE run_at >= (SELECT start FROM scheduled_start)
