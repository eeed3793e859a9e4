-- uses: signal_points
SELECT tag, lag(ts) OVER (PARTITION BY tag ORDER BY ts) AS gap_start, ts AS gap_end,
       (epoch_us(gap_end) - epoch_us(gap_start)) / 60e6 AS gap_minutes
FROM signal_points
QUALIFY gap_minutes > 60
