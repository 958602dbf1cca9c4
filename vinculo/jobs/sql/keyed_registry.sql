SELECT src_order, data_referencia,
    regexp_replace(nullif(cnpj_receita, ''), '[^0-9]', '', 'g') AS digits,
    repeat('0', 14 - length(digits)) || digits AS id,
    nullif(cnae_fiscal_principal, '') AS principal,
    nullif(cnae_fiscal_secundaria, '') AS secundaria,
    repeat('0', 7 - length(principal)) || principal AS code
FROM registry
