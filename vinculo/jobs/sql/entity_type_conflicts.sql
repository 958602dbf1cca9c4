WITH ids AS (SELECT * FROM infractions JOIN ${normalize_cnpj} USING (src_order)), as_company AS (
    WITH infractions AS (
        SELECT src_order, cnpj_pad AS cpf_cnpj, 'CNPJ' AS enquadramento_juridico FROM ids
    )
    SELECT src_order, is_valid AS fits_company FROM ${notice_id_validity}
), tested AS (
    SELECT *, regexp_extract_all(digits, '.')::INTEGER[] AS d,
        list_sum([d[i] * (11 - i) FOR i IN generate_series(1, 9)]) % 11 AS r1,
        list_sum([d[i] * (12 - i) FOR i IN generate_series(1, 10)]) % 11 AS r2,
        len(d) = 11 AND list_min(d) < list_max(d)
            AND d[10] = if(r1 < 2, 0, 11 - r1) AND d[11] = if(r2 < 2, 0, 11 - r2)
            OR cpf_cnpj LIKE '___.___.___-__' AS fits_person,
        enquadramento_juridico IS NOT DISTINCT FROM 'CNPJ' AS declared_company
    FROM ids JOIN as_company USING (src_order)
)
SELECT src_order, enquadramento_juridico,
    CASE
        WHEN declared_company AND fits_person AND NOT fits_company THEN 'person_as_company'
        WHEN NOT declared_company AND fits_company AND NOT fits_person THEN 'company_not_declared'
    END AS finding,
    coalesce(year(data_auto) BETWEEN 1981 AND 2025, false) AS in_release_years
FROM tested
WHERE finding IS NOT NULL
