WITH winners AS (
    SELECT ts, tag, value
    FROM late_tags
    WHERE ts IS NOT NULL AND tag IS NOT NULL AND received_at IS NOT NULL AND NOT isnan(value)
    QUALIFY row_number() OVER (PARTITION BY ts, tag ORDER BY received_at DESC, value DESC) = 1
)
SELECT *, 'kept' AS origin FROM input_tags ANTI JOIN winners USING (ts, tag)
UNION ALL
SELECT *, 'replaced' FROM winners SEMI JOIN input_tags USING (ts, tag)
UNION ALL
SELECT *, 'inserted' FROM winners ANTI JOIN input_tags USING (ts, tag)
