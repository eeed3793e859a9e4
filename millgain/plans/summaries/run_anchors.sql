-- uses: eligible_actions
SELECT created_at AS run_at, n_molino, min(updated_at) AS action_at
FROM eligible_actions JOIN mills USING (n_molino)
WHERE created_at IS NOT NULL AND updated_at IS NOT NULL
GROUP BY ALL
