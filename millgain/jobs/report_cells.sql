-- uses: slot_calendar, mill_gain
-- Every cell of the wide report as a row of its own.
SELECT slot, n_molino, caso, 'caso' || caso || lower(label) AS measure_name,
       CASE WHEN slot_calendar.run_at IS NOT NULL THEN coalesce(gain, 0) END AS gain
FROM slot_calendar
CROSS JOIN mills
CROSS JOIN (VALUES (1), (2)) cases(caso)
LEFT JOIN mill_gain USING (slot, n_molino, caso)
