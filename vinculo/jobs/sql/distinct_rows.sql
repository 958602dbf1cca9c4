SELECT DISTINCT cnpj_original, cnpj_pad FROM ${derive_link_key}
