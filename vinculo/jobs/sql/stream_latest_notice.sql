SELECT update_id, num_ai, cpf_cnpj, data_auto, situacao_debito, valor_auto,
    count(DISTINCT update_id) OVER notice AS n_versions
FROM infraction_updates
WINDOW notice AS (PARTITION BY num_ai, cpf_cnpj, data_auto)
QUALIFY row_number() OVER (
    notice ORDER BY ultima_atualizacao_relatorio DESC NULLS LAST, update_id DESC
) = 1
