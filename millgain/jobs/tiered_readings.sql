-- uses: scheduled_start, first_actions
-- Every reading, and whether it moves to the archive.
WITH held AS (
    SELECT run_at, action_at, unnest([first_actions.tag, tagll, taghl]) AS tag
    FROM first_actions LEFT JOIN limits_tags USING (tag)
)
SELECT ts, tag, value,
       ts < (SELECT start FROM scheduled_start) - INTERVAL 60 MINUTE AND NOT EXISTS (
           FROM held
           WHERE held.tag = reading.tag
             AND (ts BETWEEN run_at - INTERVAL 60 MINUTE AND run_at
                  OR ts BETWEEN action_at AND action_at + INTERVAL 60 MINUTE)
       ) AS moves
FROM input_tags reading
