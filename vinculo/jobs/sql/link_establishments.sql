SELECT n.*, e.* EXCLUDE (cnpj)
FROM (SELECT *, regexp_replace(cpf_cnpj, '[^0-9]', '', 'g') AS cnpj FROM ${filter_legal_entities}) n
LEFT JOIN ${prepare_establishments} e ON n.cnpj = e.cnpj
