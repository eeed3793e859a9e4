-- uses: signal_points
WITH measured AS (
    SELECT n_molino, time_bucket(INTERVAL 15 MINUTE, ts) AS bucket, avg(value) AS mean
    FROM signal_points JOIN mills USING (tag)
    WHERE value >= 0
    GROUP BY ALL
), grid AS (
    SELECT n_molino, unnest(generate_series(min(bucket), max(bucket), INTERVAL 15 MINUTE)) AS bucket
    FROM measured
    GROUP BY n_molino
), placed AS (
    SELECT grid.n_molino, grid.bucket AS bucket_start, earlier.mean AS low, later.mean AS high,
           date_diff('minute', earlier.bucket, grid.bucket) AS passed,
           date_diff('minute', earlier.bucket, later.bucket) AS span
    FROM grid
    ASOF JOIN measured earlier ON grid.n_molino = earlier.n_molino AND grid.bucket >= earlier.bucket
    ASOF JOIN measured later ON grid.n_molino = later.n_molino AND grid.bucket <= later.bucket
)
SELECT n_molino, bucket_start,
       CASE WHEN span = 0 THEN low WHEN span <= 75 THEN low + (high - low) * passed / span END AS tph,
       CASE WHEN span = 0 THEN 'measured' WHEN span <= 75 THEN 'interpolated' ELSE 'missing' END AS origin
FROM placed
