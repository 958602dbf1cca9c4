SELECT id AS cnpj_receita, first(principal ORDER BY src_order) AS cnae_fiscal_principal,
    first(secundaria ORDER BY src_order) AS cnae_fiscal_secundaria, count(*) AS n_rows
FROM ${keyed_registry}
GROUP BY id
