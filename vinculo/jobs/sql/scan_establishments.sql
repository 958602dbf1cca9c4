SELECT file_name, record_no,
    fields[list_position(names, 'cnpj_basico')] AS cnpj_basico,
    fields[list_position(names, 'cnpj_ordem')] AS cnpj_ordem,
    fields[list_position(names, 'cnpj_dv')] AS cnpj_dv,
    fields[list_position(names, 'matriz_filial')] AS matriz_filial,
    fields[list_position(names, 'situacao_cadastral')] AS situacao_cadastral,
    fields[list_position(names, 'data_situacao_cadastral')] AS data_situacao_cadastral,
    fields[list_position(names, 'data_inicio_atividade')] AS data_inicio_atividade,
    fields[list_position(names, 'cnae_fiscal_principal')] AS cnae_fiscal_principal,
    fields[list_position(names, 'cnae_fiscal_secundaria')] AS cnae_fiscal_secundaria,
    fields[list_position(names, 'cep')] AS cep,
    fields[list_position(names, 'uf')] AS uf,
    fields[list_position(names, 'municipio')] AS municipio
FROM ${split_dump_records}
WHERE problem IS NULL
