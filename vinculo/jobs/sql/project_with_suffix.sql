SELECT cnpj, matriz_filial, COLUMNS('^(situacao|data|cnae|cep|uf|municipio).*') AS '\0_estab'
FROM (
    SELECT cnpj, matriz_filial, situacao_cadastral, data_situacao_cadastral, data_inicio_atividade,
        cnae_fiscal_principal, cnae_fiscal_secundaria, cep, uf, municipio
    FROM ${first_establishments}
)
