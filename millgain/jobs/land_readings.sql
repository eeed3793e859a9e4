SELECT ts::DATE AS reading_date,
       CASE WHEN ts IS NULL THEN 'no_time'
            WHEN coalesce(tag, '') = '' THEN 'no_tag'
            WHEN value IS NULL OR isnan(value) THEN 'no_value'
            WHEN tag IN (SELECT unnest([l.tag, l.tagll, l.taghl]) FROM limits_tags l) THEN 'accepted'
            ELSE 'unknown_tag' END AS status,
       count(*) AS n_rows,
       count(DISTINCT tag) AS n_tags
FROM input_tags
GROUP BY 1, 2
