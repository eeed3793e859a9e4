-- uses: mill_gain, eligible_actions
WITH advised AS (
    SELECT DISTINCT slot, n_molino, caso, gain,
           coalesce(nullif(lower(trim(split_part(description, ':', 1), ' ')), ''), 'unknown') AS advice
    FROM mill_gain JOIN eligible_actions USING (n_molino)
    WHERE created_at = run_at AND updated_at = action_at
)
SELECT advice, caso, count(*) AS n_scored, count(DISTINCT n_molino) AS n_mills, sum(share) AS total_gain
FROM (SELECT *, gain / count(*) OVER (PARTITION BY slot, n_molino) AS share FROM advised)
GROUP BY advice, caso
