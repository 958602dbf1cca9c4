SELECT r.*,
    n.nome_municipio_geobr AS municipality_name_geobr,
    n.ultima_atualizacao_relatorio AS report_last_update,
    n.enquadramento_juridico AS legal_entity_type,
    n.cpf_cnpj AS original_cnpj,
    n.cnpj_pad AS cnpj,
    m.code_muni AS geobr_municipality_code
FROM ${drop_columns} r
JOIN ${prepare_infractions} n USING (src_order)
LEFT JOIN municipalities m ON n.codigo_municipio = m.code_muni::VARCHAR
