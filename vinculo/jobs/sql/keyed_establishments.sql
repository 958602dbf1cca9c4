SELECT *,
    repeat('0', 8 - length(cnpj_basico)) || nullif(cnpj_basico, '')
        || repeat('0', 4 - length(cnpj_ordem)) || nullif(cnpj_ordem, '')
        || repeat('0', 2 - length(cnpj_dv)) || nullif(cnpj_dv, '') AS cnpj,
    repeat('0', 7 - length(cnae_fiscal_principal)) || nullif(cnae_fiscal_principal, '') AS code
FROM establishments
