-- uses: gain_report
SELECT * FROM gain_report
