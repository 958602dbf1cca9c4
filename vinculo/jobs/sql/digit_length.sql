SELECT src_order, n_digits, coalesce(n_digits <= 14, false) AS is_14 FROM ${normalize_cnpj}
