-- uses: slot_actions
SELECT slot, n_molino, label, tag, run_at, min(updated_at) AS action_at
FROM slot_actions JOIN mills USING (n_molino)
WHERE updated_at IS NOT NULL
GROUP BY ALL
