WITH notices AS (
    SELECT *, regexp_replace(cpf_cnpj, '[^0-9]', '', 'g') AS digits,
        isfinite(valor_auto) AND valor_auto > 0 AS is_positive,
        if(is_positive, valor_auto * factor, NULL) AS fine,
        if(situacao_debito = 'Quitado', fine, NULL) AS paid
    FROM ${merge_notice_updates}
    JOIN ${money_values}
        ON moeda IS NOT DISTINCT FROM stated_in AND data_auto IS NOT DISTINCT FROM stated_on
    WHERE enquadramento_juridico = 'CNPJ' AND year(data_auto) BETWEEN 1981 AND 2025
)
SELECT year(data_auto)::INTEGER AS ano, cod_secao AS cnae_section_code, count(*) AS n_notices,
    count(fine) AS n_fines, count(*) FILTER (is_positive AND fine IS NULL) AS n_unconverted,
    count(paid) AS n_paid, coalesce(sum(fine), 0) AS imposed_reais,
    coalesce(sum(paid), 0) AS paid_reais, coalesce(sum(paid), 0) / sum(fine) AS prop_paid
FROM notices
LEFT JOIN ${prepare_registry}
    ON repeat('0', 14 - length(digits)) || digits IS NOT DISTINCT FROM cnpj_receita
LEFT JOIN ${prepare_cnae_dictionary}
    ON repeat('0', 7 - length(cnae_fiscal_principal)) || cnae_fiscal_principal
        IS NOT DISTINCT FROM cod_cnae
GROUP BY ALL
