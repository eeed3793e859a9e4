-- uses: run_baselines, first_actions
WITH levels AS (
    SELECT slot, n_molino, baseline, later - baseline AS rise_tph
    FROM run_baselines
    JOIN (
        SELECT slot, n_molino, avg(value) AS later
        FROM slot_calendar JOIN valid_readings ON ts > run_at AND ts <= run_at + INTERVAL 2 HOUR
        GROUP BY ALL
    ) USING (slot, n_molino)
)
SELECT treated.*, control.slot AS control_slot, control.baseline AS control_baseline,
       control.rise_tph AS control_rise_tph, treated.rise_tph - control.rise_tph AS net_tph
FROM (FROM levels SEMI JOIN first_actions USING (slot, n_molino)) treated
LEFT JOIN (FROM levels ANTI JOIN first_actions USING (slot, n_molino)) control USING (n_molino)
QUALIFY row_number() OVER (
    PARTITION BY treated.slot, n_molino
    ORDER BY round(abs(treated.baseline - control.baseline), 6), control.slot
) = 1
