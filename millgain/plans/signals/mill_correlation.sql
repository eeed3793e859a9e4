-- uses: valid_readings
WITH means AS (
    SELECT n_molino, time_bucket(INTERVAL 15 MINUTE, ts) AS bucket, avg(value) AS tph
    FROM valid_readings
    GROUP BY ALL
)
SELECT a.n_molino AS mill_a, b.n_molino AS mill_b, lag_minutes, count(*) AS n_pairs,
       CASE WHEN min(a.tph) < max(a.tph) AND min(b.tph) < max(b.tph)
            THEN corr(a.tph, b.tph) END AS correlation
FROM (SELECT *, unnest([0, 15, 30, 45, 60]) AS lag_minutes FROM means) a
JOIN means b ON b.bucket = a.bucket + to_minutes(lag_minutes) AND b.n_molino <> a.n_molino
GROUP BY 1, 2, 3
HAVING n_pairs >= 3
