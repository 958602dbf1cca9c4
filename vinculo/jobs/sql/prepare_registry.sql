SELECT id AS cnpj_receita, principal AS cnae_fiscal_principal, secundaria AS cnae_fiscal_secundaria
FROM ${keyed_registry}
QUALIFY row_number() OVER (PARTITION BY id ORDER BY src_order) = 1
