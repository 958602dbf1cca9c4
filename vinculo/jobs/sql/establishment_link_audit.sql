WITH taken AS (
    SELECT regexp_replace(cpf_cnpj, '[^0-9]', '', 'g') AS cnpj FROM ${filter_legal_entities}
), firsts AS ${first_establishments}, repeats AS ${keyed_establishments}
SELECT (SELECT count(*) FROM taken) AS rows_before,
    (SELECT count(*) FROM taken SEMI JOIN firsts USING (cnpj)) AS matched_rows,
    (SELECT count(*) FROM taken LEFT JOIN firsts USING (cnpj)) AS rows_after,
    (SELECT count(*) FROM taken LEFT JOIN repeats USING (cnpj)) AS rows_if_repeats_kept
