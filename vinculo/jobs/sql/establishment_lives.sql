SELECT cnpj, uf AS state, cnae_fiscal_principal AS activity,
    CASE WHEN regexp_full_match(data_inicio_atividade, '(19|[2-9][0-9])[0-9]{6}')
        THEN try_strptime(data_inicio_atividade, '%Y%m%d')::DATE END AS opened,
    CASE WHEN regexp_full_match(data_situacao_cadastral, '(19|[2-9][0-9])[0-9]{6}')
            AND situacao_cadastral IN ('08', '8')
        THEN try_strptime(data_situacao_cadastral, '%Y%m%d')::DATE END AS closed
FROM ${first_establishments}
