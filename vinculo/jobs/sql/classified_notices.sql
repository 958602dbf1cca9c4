SELECT *
FROM ${linked_notices} n
LEFT JOIN ${prepare_cnae_dictionary} d ON n.code IS NOT DISTINCT FROM d.cod_cnae
