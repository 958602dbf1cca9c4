WITH editions AS (
    SELECT id, data_referencia AS day, first(code ORDER BY src_order) AS code
    FROM ${keyed_registry}
    WHERE id IS NOT NULL AND data_referencia IS NOT NULL
    GROUP BY ALL
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY day)
        - row_number() OVER (PARTITION BY id, code ORDER BY day) AS run
    FROM editions
)
SELECT id AS cnpj_pad, min(day) AS valid_from,
    lead(min(day)) OVER (PARTITION BY id ORDER BY min(day)) AS valid_to,
    code AS primary_cnae_code, count(*) AS n_editions
FROM runs
GROUP BY id, code, run
