SELECT n.*, r.cnae_fiscal_principal, r.cnae_fiscal_secundaria,
    coalesce(r.found, false) AS match_base_full,
    r.cnae_fiscal_principal IS NOT NULL AS coded,
    repeat('0', 7 - length(r.cnae_fiscal_principal)) || r.cnae_fiscal_principal AS code
FROM ${prepare_infractions} n
LEFT JOIN (SELECT *, true AS found FROM ${prepare_registry}) r
    ON n.cnpj_pad IS NOT DISTINCT FROM r.cnpj_receita
