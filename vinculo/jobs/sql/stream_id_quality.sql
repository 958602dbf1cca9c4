SELECT date_trunc('month', ultima_atualizacao_relatorio)::DATE AS report_month, count(*) AS n,
    count(*) FILTER (cpf_cnpj IS NULL) AS n_null, count(*) FILTER (is_valid) AS n_valid,
    n - n_null - n_valid AS n_invalid
FROM infractions JOIN ${notice_id_validity} USING (src_order)
GROUP BY report_month
