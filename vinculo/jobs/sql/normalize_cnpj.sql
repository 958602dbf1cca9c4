SELECT src_order,
    regexp_replace(cpf_cnpj, '[^0-9]', '', 'g') AS digits,
    length(digits)::INTEGER AS n_digits,
    repeat('0', 14 - n_digits) || digits AS cnpj_pad,
    CASE WHEN n_digits = 13 THEN '0' || digits ELSE digits END AS cnpj_restored
FROM infractions
