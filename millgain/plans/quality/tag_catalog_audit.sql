WITH tags AS (
    SELECT tag FROM input_tags
    UNION SELECT tag FROM mills
    UNION SELECT unnest([tag, tagll, taghl]) FROM limits_tags
), roles AS (
    SELECT tag,
           CASE WHEN tag IN (SELECT tag FROM mills) THEN 'throughput'
                WHEN tag IN (SELECT tag FROM limits_tags) THEN 'signal'
                WHEN tag IN (SELECT taghl FROM limits_tags) THEN 'high_limit'
                WHEN tag IN (SELECT tagll FROM limits_tags) THEN 'low_limit'
                ELSE 'unknown' END AS tag_role
    FROM tags
    WHERE tag IS NOT NULL
)
SELECT tag, tag_role,
       (SELECT count(*) FROM limits_tags l WHERE roles.tag IN (l.tag, l.tagll, l.taghl)) AS n_catalog_rows,
       coalesce(n_rows, 0) AS n_readings, first_ts, last_ts,
       (SELECT min(known.tag) FROM roles known
        WHERE roles.tag_role = 'unknown' AND known.tag_role <> 'unknown'
          AND lower(trim(known.tag, ' ')) = lower(trim(roles.tag, ' '))) AS likely_tag
FROM roles
LEFT JOIN (
    SELECT tag, count(*) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts FROM input_tags GROUP BY tag
) USING (tag)
