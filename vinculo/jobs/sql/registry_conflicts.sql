WITH conflicts AS (
    SELECT id, count(*) AS n_rows, count(DISTINCT [code]) AS n_codes,
        first(code ORDER BY src_order) AS kept_code
    FROM ${keyed_registry}
    GROUP BY id
    HAVING n_codes > 1
)
SELECT id AS cnpj_pad, n_rows, n_codes, kept_code, count(n.src_order) AS n_notices
FROM conflicts LEFT JOIN ${prepare_infractions} n ON id IS NOT DISTINCT FROM n.cnpj_pad
GROUP BY ALL
