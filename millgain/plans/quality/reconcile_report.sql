-- uses: report_cells, stored_cells
SELECT slot, measure_name, 'differs' AS status, stored_gain, gain AS fresh_gain
FROM (SELECT DISTINCT slot, measure_name, if(isnan(gain), NULL, gain) AS stored_gain FROM stored_cells)
JOIN report_cells USING (slot, measure_name)
WHERE stored_gain IS DISTINCT FROM gain AND (abs(stored_gain - gain) <= 0.000001) IS NOT TRUE
UNION ALL
SELECT slot, NULL, 'missing', NULL, NULL FROM slot_calendar ANTI JOIN stored_report USING (slot)
