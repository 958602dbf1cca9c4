WITH classified AS ${classified_notices}, validity AS (
    -- The padded id is what is tested here.
    WITH infractions AS (SELECT * REPLACE (cnpj_pad AS cpf_cnpj) FROM classified)
    SELECT * FROM ${notice_id_validity}
)
SELECT ano,
    CASE
        WHEN cnpj_pad IS NULL OR trim(cnpj_pad, '0') = '' THEN 'no_id'
        WHEN cod_cnae IS NOT NULL THEN 'classified'
        WHEN coded THEN 'code_unknown'
        WHEN match_base_full THEN 'code_missing'
        WHEN NOT is_valid THEN 'id_invalid'
        ELSE 'not_in_registry'
    END AS outcome,
    count(*) AS n, count(DISTINCT [cnpj_pad]) AS n_ids
FROM classified JOIN validity USING (src_order)
GROUP BY ALL
