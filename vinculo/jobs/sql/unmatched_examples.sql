SELECT (row_number() OVER (ORDER BY min(src_order)))::INTEGER AS position, cnpj_original, cnpj_pad
FROM ${linked_notices}
WHERE NOT coded
GROUP BY cnpj_original, cnpj_pad
QUALIFY position <= 10
