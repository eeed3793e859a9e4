-- uses: report_cells
SELECT slot, n_molino, gain,
       sum(coalesce(gain, 0)) OVER in_order AS total_to_date,
       sum(coalesce(gain, 0)) OVER (PARTITION BY n_molino, date_trunc('month', slot) ORDER BY slot)
           AS month_to_date,
       sum(coalesce(gain, 0)) OVER (in_order ROWS 41 PRECEDING) AS trailing_week
FROM (SELECT slot, n_molino, sum(gain) AS gain FROM report_cells GROUP BY ALL)
WINDOW in_order AS (PARTITION BY n_molino ORDER BY slot)
