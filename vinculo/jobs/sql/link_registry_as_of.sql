WITH editions AS (
    SELECT id, data_referencia AS day, first(code ORDER BY src_order) AS code
    FROM ${keyed_registry}
    WHERE data_referencia IS NOT NULL
    GROUP BY ALL
), earliest AS (
    SELECT * FROM editions QUALIFY day = min(day) OVER (PARTITION BY id)
)
SELECT src_order,
    CASE WHEN a.id IS NOT NULL THEN 'as_of' WHEN e.id IS NOT NULL THEN 'earliest' ELSE 'none' END
        AS basis,
    coalesce(a.day, e.day) AS data_referencia,
    if(basis = 'as_of', a.code, e.code) AS primary_cnae_code
FROM ${prepare_infractions}
ASOF LEFT JOIN editions a ON cnpj_pad = a.id AND data_auto >= a.day
LEFT JOIN earliest e ON cnpj_pad = e.id
