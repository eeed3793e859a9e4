-- uses: first_actions, valid_readings
SELECT slot, n_molino, ts, value, hl
FROM first_actions JOIN valid_readings USING (n_molino)
WHERE ts BETWEEN action_at AND action_at + INTERVAL 1 HOUR
