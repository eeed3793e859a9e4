-- uses: mill_gain, response_blocks
SELECT slot, n_molino, gain, sum(hours) AS observed_hours,
       sum((mean_tph - baseline) * hours) AS observed_gain
FROM (
    SELECT *, 1 - abs(epoch_us(block_start) - epoch_us(action_at)) / 36e8 AS hours
    FROM mill_gain JOIN response_blocks USING (slot, n_molino)
)
GROUP BY ALL
