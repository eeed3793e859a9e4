-- uses: slot_calendar, eligible_actions
SELECT slot, run_at, a.* EXCLUDE (created_at)
FROM slot_calendar JOIN eligible_actions a ON a.created_at = run_at
