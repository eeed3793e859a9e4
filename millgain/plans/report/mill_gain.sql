-- uses: first_actions, baseline_means, response_blocks
SELECT slot, n_molino, run_at, action_at, baseline, baseline_hl, caso,
       count(*) AS n_blocks, sum(mean_tph - baseline) AS gain
FROM first_actions
JOIN baseline_means USING (slot, n_molino)
JOIN response_blocks USING (slot, n_molino)
GROUP BY ALL
