SELECT count(*) AS total_rows,
    count(*) FILTER (length(cnpj_pad) = 14) AS rows_with_14_digits,
    rows_with_14_digits / nullif(total_rows, 0) AS prop_with_14_digits,
    count(DISTINCT [cnpj_pad]) AS unique_cnpjs,
    count(code) AS matched_rows,
    matched_rows / nullif(total_rows, 0) AS prop_matched_rows,
    count(DISTINCT [cpf_cnpj]) AS total_unique,
    count(DISTINCT [cpf_cnpj]) FILTER (coded) AS matched_unique,
    matched_unique / nullif(total_unique, 0) AS prop_unique,
    count(*) FILTER (coalesce(codigo_municipio, '') = '') AS missing_municipality_code,
    missing_municipality_code / nullif(total_rows, 0) AS prop_missing_municipality_code,
    count(DISTINCT [num_ai]) AS unique_keys,
    total_rows - unique_keys AS duplicates
FROM ${linked_notices}
