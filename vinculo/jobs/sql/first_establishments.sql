SELECT *
FROM ${keyed_establishments}
WHERE cnpj IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY cnpj ORDER BY src_order) = 1
