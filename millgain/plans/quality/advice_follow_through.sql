WITH parsed AS (
    SELECT n_molino, updated_at AS action_at, tag, regexp_extract(
               nfc_normalize(lower(description)),
               '^[^:]*(alimentación|agua|potencia): de ([0-9]+(?:\.[0-9]+)?) a ([0-9]+(?:\.[0-9]+)?) ',
               ['signal', 'before', 'target']
           ) AS advice
    FROM recom_implemented JOIN mills USING (n_molino)
    WHERE entre_limites IS NOT TRUE AND updated_at IS NOT NULL
), advised AS (
    SELECT DISTINCT n_molino, action_at,
           CASE advice.signal
               WHEN 'agua' THEN replace(tag, '.FEED', '.WATER')
               WHEN 'potencia' THEN replace(tag, '.FEED', '.POWER')
               ELSE tag
           END AS tag,
           try_cast(advice.before AS DOUBLE) AS from_value, try_cast(advice.target AS DOUBLE) AS target_value
    FROM parsed
    WHERE from_value <> target_value
), points AS (
    SELECT tag, ts, max(value) AS value FROM input_tags WHERE isfinite(value) AND value >= 0 GROUP BY ALL
)
SELECT advised.*, count(ts) AS n_instants, avg(value) AS mean_value,
       min(ts) FILTER (if(target_value > from_value, value >= target_value, value <= target_value)) AS reached_at
FROM advised
LEFT JOIN points ON points.tag = advised.tag AND ts BETWEEN action_at AND action_at + INTERVAL 60 MINUTE
GROUP BY ALL
