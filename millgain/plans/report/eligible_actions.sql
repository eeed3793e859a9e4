SELECT created_at, id, updated_at, n_molino, val_actual, description
FROM recom_implemented
WHERE NOT coalesce(entre_limites, false)
