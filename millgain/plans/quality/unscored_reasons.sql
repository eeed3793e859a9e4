-- uses: slot_calendar, slot_actions, first_actions, baseline_buckets, response_blocks
SELECT slot, n_molino,
       CASE WHEN slot NOT IN (SELECT slot FROM latest_run_per_slot) THEN 'no_run'
            WHEN run_at IS NULL THEN 'not_implemented'
            WHEN NOT EXISTS (
                FROM recom_implemented a WHERE a.created_at = run_at AND a.n_molino = mills.n_molino
            ) THEN 'no_action'
            WHEN (slot, n_molino) NOT IN (
                SELECT (slot, n_molino) FROM slot_actions WHERE n_molino IS NOT NULL
            ) THEN 'within_limits'
            WHEN (slot, n_molino) NOT IN (SELECT (slot, n_molino) FROM first_actions) THEN 'not_applied'
            WHEN (slot, n_molino) NOT IN (SELECT (slot, n_molino) FROM baseline_buckets) THEN 'no_baseline'
            WHEN (slot, n_molino) NOT IN (SELECT (slot, n_molino) FROM response_blocks) THEN 'no_response'
            ELSE 'scored' END AS status
FROM slot_calendar CROSS JOIN mills
