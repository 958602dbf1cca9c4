SELECT src_order, year(data_auto)::INTEGER AS ano,
    CASE
        WHEN enquadramento_juridico IS DISTINCT FROM 'CNPJ' THEN 'not_company'
        WHEN data_auto IS NULL THEN 'no_date'
        WHEN ano NOT BETWEEN 1981 AND 2025 THEN 'outside_window'
        ELSE 'kept'
    END AS disposition
FROM infractions
