SELECT num_ai, count(*) AS n_rows,
    count(DISTINCT row(data_auto, cpf_cnpj, situacao_debito, valor_auto)) AS n_versions,
    count(DISTINCT [cnpj_pad]) AS n_ids, min(src_order) AS first_src_order
FROM ${prepare_infractions}
GROUP BY num_ai
HAVING n_rows > 1
