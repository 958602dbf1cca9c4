SELECT src_order, cpf_cnpj AS cnpj_original, cnpj_pad
FROM infractions JOIN ${normalize_cnpj} USING (src_order)
