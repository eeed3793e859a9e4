-- uses: gain_report
SELECT * FROM stored_report
UNION ALL BY NAME
SELECT * FROM gain_report ANTI JOIN stored_report USING (slot)
