SELECT src_order, cnpj_restored FROM ${normalize_cnpj}
