SELECT * EXCLUDE (digits)
FROM (
    SELECT *,
        year(data_auto)::INTEGER AS ano,
        cpf_cnpj AS cnpj_original,
        regexp_replace(cpf_cnpj, '[^0-9]', '', 'g') AS digits,
        repeat('0', 14 - length(digits)) || digits AS cnpj_pad
    FROM infractions
    WHERE enquadramento_juridico = 'CNPJ' AND year(data_auto) BETWEEN 1981 AND 2025
)
