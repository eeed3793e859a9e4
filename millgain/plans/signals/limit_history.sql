-- uses: constant_stretches
SELECT tag, first_ts AS valid_from,
       lead(first_ts) OVER (PARTITION BY tag ORDER BY first_ts) AS valid_to, value, n_instants
FROM constant_stretches
WHERE tag IN (SELECT unnest([tagll, taghl]) FROM limits_tags)
