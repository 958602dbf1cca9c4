SELECT src_order, repeat('0', 8 - length(cnpj_basico)) || cnpj_basico AS cnpj_basico,
    repeat('0', 4 - length(cnpj_ordem)) || cnpj_ordem AS cnpj_ordem,
    repeat('0', 2 - length(cnpj_dv)) || cnpj_dv AS cnpj_dv
FROM establishments
