SELECT * FROM (
    SELECT id, created_at, updated_at, n_molino, unnest([
        CASE WHEN id IS NULL THEN 'no_id' END,
        CASE WHEN id IS NOT NULL AND n_with_id > 1 THEN 'repeated_id' END,
        CASE WHEN created_at IS NULL THEN 'no_run_time' END,
        CASE WHEN created_at IS NOT NULL AND NOT is_known THEN 'unknown_run' END,
        CASE WHEN (n_molino IN (SELECT n_molino FROM mills)) IS NOT TRUE THEN 'unknown_mill' END,
        CASE WHEN updated_at IS NULL THEN 'not_applied' END,
        CASE WHEN updated_at < created_at THEN 'applied_before_run' END
    ]) AS defect
    FROM (
        SELECT *, count(*) OVER (PARTITION BY id) AS n_with_id,
               EXISTS (FROM recommender_runs r WHERE r.created_at = a.created_at) AS is_known
        FROM recom_implemented a
    )
)
WHERE defect IS NOT NULL
