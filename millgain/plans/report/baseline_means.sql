-- uses: baseline_buckets
SELECT slot, n_molino, avg(mean_tph) AS baseline, avg(mean_hl) AS baseline_hl,
       CASE WHEN avg(mean_tph) >= avg(mean_hl) * 0.9 THEN 1 ELSE 2 END AS caso
FROM baseline_buckets
GROUP BY slot, n_molino
