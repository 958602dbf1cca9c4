SELECT * EXCLUDE (src_order)
FROM (
    SELECT * REPLACE (repeat('0', 7 - length(cod_cnae)) || cod_cnae AS cod_cnae)
    FROM (SELECT src_order, nullif(COLUMNS('^(cod|nm)_.*'), '') AS '\0' FROM cnae_dictionary)
)
QUALIFY row_number() OVER (PARTITION BY cod_cnae ORDER BY src_order) = 1
