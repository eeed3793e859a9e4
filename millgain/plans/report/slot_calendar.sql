-- uses: latest_run_per_slot
SELECT slot, slot + INTERVAL 4 HOUR AS next_slot, run_at
FROM (SELECT unnest(range(min(slot), max(slot), INTERVAL 4 HOUR)) AS slot FROM latest_run_per_slot)
LEFT JOIN latest_run_per_slot USING (slot)
