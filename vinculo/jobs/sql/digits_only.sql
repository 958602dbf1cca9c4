SELECT src_order, digits FROM ${normalize_cnpj}
