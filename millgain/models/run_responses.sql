-- uses: distinct_runs, run_anchors
-- The rows that action_propensity scores.
SELECT run_at, n_molino, action_at IS NOT NULL AS acted
FROM distinct_runs CROSS JOIN mills LEFT JOIN run_anchors USING (run_at, n_molino)
