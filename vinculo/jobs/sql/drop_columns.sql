SELECT src_order,
    data_auto AS infraction_date,
    nome_municipio AS municipality_name,
    codigo_municipio AS municipality_code,
    num_ai AS infraction_notice_number,
    tipo_infracao AS infraction_type,
    uf AS state_abbr,
    situacao_debito AS debt_status,
    tipo_auto AS notice_type,
    moeda,
    enquadramento_legal AS legal_framework,
    nome_razao_social AS company_name,
    cpf_cnpj AS taxpayer_id,
    valor_auto AS fine_amount,
    ano,
    code AS primary_cnae_code,
    cnae_fiscal_secundaria AS secondary_cnae_codes,
    nm_cnae AS primary_cnae_description,
    cod_classe AS cnae_class_code,
    nm_classe AS cnae_class_description,
    cod_grupo AS cnae_group_code,
    nm_grupo AS cnae_group_description,
    cod_divisao AS cnae_division_code,
    nm_divisao AS cnae_division_description,
    cod_secao AS cnae_section_code,
    nm_secao AS cnae_section_description
FROM ${classified_notices}
