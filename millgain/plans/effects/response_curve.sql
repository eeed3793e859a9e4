-- uses: mill_gain, valid_readings
SELECT n_molino, caso, offset_minutes, count(*) AS n_slots,
       avg(lift) AS mean_lift, stddev_samp(lift) AS sd_lift
FROM (
    SELECT slot, n_molino, caso,
           10 * floor((epoch_us(ts) - epoch_us(action_at)) / 6e8)::INTEGER AS offset_minutes,
           avg(value) - any_value(baseline) AS lift
    FROM mill_gain JOIN valid_readings USING (n_molino)
    WHERE ts >= action_at - INTERVAL 1 HOUR AND ts < action_at + INTERVAL 4 HOUR
    GROUP BY 1, 2, 3, 4
)
GROUP BY ALL
