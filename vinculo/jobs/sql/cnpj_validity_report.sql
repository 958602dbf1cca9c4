SELECT length(regexp_replace(cpf_cnpj, '[^0-9]', '', 'g'))::INTEGER AS n_raw,
    length(candidate)::INTEGER AS n_pad,
    CASE WHEN cpf_cnpj IS NOT NULL THEN is_valid END AS valid_pad,
    count(*) AS n
FROM ${prepare_infractions} JOIN ${notice_id_validity} USING (src_order)
GROUP BY ALL
