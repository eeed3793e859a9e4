-- uses: stream_valid_readings
SELECT n_molino, bucket + to_minutes(age) AS window_end, count(*) AS n_buckets,
       avg(tph) AS baseline, avg(hl) AS baseline_hl, if(baseline >= baseline_hl * 0.9, 1, 2) AS caso
FROM (
    SELECT n_molino, time_bucket(INTERVAL 15 MINUTE, ts) AS bucket, avg(value) AS tph, avg(hl) AS hl
    FROM stream_valid_readings
    GROUP BY ALL
)
CROSS JOIN (VALUES (15), (30), (45), (60)) ages(age)
GROUP BY 1, 2
