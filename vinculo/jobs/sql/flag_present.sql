SELECT src_order, coalesce(cpf_cnpj, '') <> '' AS has_cpf_cnpj,
    coalesce(codigo_municipio, '') <> '' AS has_codigo_municipio,
    coalesce(num_ai, '') <> '' AS has_num_ai
FROM infractions
