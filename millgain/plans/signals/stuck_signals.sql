-- uses: constant_stretches
SELECT *
FROM constant_stretches SEMI JOIN limits_tags USING (tag)
WHERE n_instants >= 3 AND last_ts >= first_ts + INTERVAL 1 HOUR
