SELECT *
FROM recom_implemented
WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY updated_at DESC NULLS LAST, val_actual DESC NULLS LAST, created_at DESC NULLS LAST,
             n_molino DESC NULLS LAST, entre_limites DESC NULLS LAST, description DESC NULLS LAST
) = 1
