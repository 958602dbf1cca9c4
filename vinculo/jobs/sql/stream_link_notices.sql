SELECT src_order, ano, cnpj_pad, code AS primary_cnae_code, cod_secao AS cnae_section_code
FROM ${classified_notices}
