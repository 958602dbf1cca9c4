SELECT DISTINCT src_order, repeat('0', 7 - length(piece)) || piece AS code
FROM (
    SELECT src_order, trim(unnest(string_split(cnae_fiscal_secundaria, ',')), ' ') AS piece
    FROM registry
)
WHERE piece <> ''
