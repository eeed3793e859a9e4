-- uses: baseline_means, response_blocks
SELECT slot, n_molino, block_start, baseline, mean_tph, mean_tph - baseline AS delta
FROM response_blocks JOIN baseline_means USING (slot, n_molino)
