SELECT ano, cod_secao AS cnae_section_code, moeda, count(*) AS n_notices,
    count(amount) AS n_amounts, sum(amount) AS total_amount, median(amount) AS median_amount,
    max(amount) AS max_amount
FROM (SELECT *, if(isfinite(valor_auto), valor_auto, NULL) AS amount FROM ${classified_notices})
GROUP BY ALL
