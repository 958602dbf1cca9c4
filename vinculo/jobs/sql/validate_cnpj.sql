WITH ids AS (
    SELECT 'infractions' AS source, src_order, cpf_cnpj AS id FROM ${filter_legal_entities}
    UNION ALL
    SELECT 'registry', src_order, cnpj_receita FROM registry
), candidates AS (
    SELECT *, regexp_replace(id, '[^0-9]', '', 'g') AS digits,
        CASE WHEN length(digits) = 13 THEN '0' || digits ELSE digits END AS candidate,
        regexp_extract_all(candidate, '.')::INTEGER[] AS d,
        [6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2] AS weights
    FROM ids
), faults AS (
    SELECT *,
        list_sum([d[i] * weights[i + 1] FOR i IN generate_series(1, 12)]) % 11 AS r1,
        list_sum([d[i] * weights[i] FOR i IN generate_series(1, 13)]) % 11 AS r2,
        CASE
            WHEN candidate IS NULL THEN 'missing'
            WHEN len(d) <> 14 THEN 'length'
            WHEN list_min(d) = list_max(d) THEN 'repeated_digit'
            WHEN d[13] <> if(r1 < 2, 0, 11 - r1) THEN 'first_check'
            WHEN d[14] <> if(r2 < 2, 0, 11 - r2) THEN 'second_check'
        END AS fault
    FROM candidates
)
SELECT source, src_order, candidate, fault IS NULL AS is_valid, fault FROM faults
