WITH firsts AS ${first_establishments}, head_offices AS (
    SELECT cnpj[:8] AS root, arg_min(code, cnpj) AS code
    FROM firsts
    WHERE matriz_filial = '1' AND code IS NOT NULL AND length(cnpj) = 14
    GROUP BY ALL
)
SELECT n.src_order,
    CASE
        WHEN n.code IS NOT NULL THEN 'registry'
        WHEN e.code IS NOT NULL THEN 'establishment'
        WHEN h.code IS NOT NULL THEN 'head_office'
        ELSE 'none'
    END AS code_source,
    coalesce(n.code, e.code, h.code) AS primary_cnae_code
FROM ${linked_notices} n
LEFT JOIN firsts e ON n.cnpj_pad = e.cnpj
LEFT JOIN head_offices h ON h.root = CASE WHEN length(n.cnpj_pad) = 14 THEN n.cnpj_pad[:8] END
