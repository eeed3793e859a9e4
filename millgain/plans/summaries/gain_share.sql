-- uses: shift_tonnage, observed_time_gain
SELECT *, observed_gain / nullif(tonnes, 0) AS share
FROM (
    SELECT n_molino, date_trunc('month', slot)::DATE AS month_start,
           coalesce(sum(tonnes), 0) AS tonnes, count(gain) AS n_scored,
           coalesce(sum(gain), 0) AS reported_gain, coalesce(sum(observed_gain), 0) AS observed_gain
    FROM shift_tonnage FULL JOIN observed_time_gain USING (slot, n_molino)
    GROUP BY 1, 2
)
