SELECT if(update_id IS NULL, 'snapshot', 'update') AS origin,
    coalesce(update_id, src_order) AS origin_id, * EXCLUDE (src_order, update_id)
FROM ${append_rows}
QUALIFY row_number() OVER (
    PARTITION BY num_ai, cpf_cnpj, data_auto
    ORDER BY ultima_atualizacao_relatorio DESC NULLS LAST, update_id DESC NULLS LAST, src_order DESC
) = 1
