SELECT r.src_order, r.code AS cnae_fiscal_principal, d.* EXCLUDE (cod_cnae)
FROM ${keyed_registry} r
LEFT JOIN ${prepare_cnae_dictionary} d ON r.code IS NOT DISTINCT FROM d.cod_cnae
