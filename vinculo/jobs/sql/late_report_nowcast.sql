WITH reported AS (
    SELECT ano, data_auto, min(ultima_atualizacao_relatorio)::DATE AS first_report,
        (SELECT max(ultima_atualizacao_relatorio)::DATE FROM infractions) AS last_report
    FROM ${prepare_infractions}
    GROUP BY ano, num_ai, cpf_cnpj, data_auto
), notices AS (
    SELECT ano,
        if(first_report IS NULL, NULL, greatest(first_report - data_auto, 0)) AS delay,
        if(first_report IS NULL, NULL, greatest(last_report - data_auto, 0)) AS age
    FROM reported
), risks AS (
    SELECT d, count(*) FILTER (delay = d) AS n, count(*) AS r
    FROM (SELECT DISTINCT delay AS d FROM notices) JOIN notices ON delay <= d AND age >= d
    GROUP BY d
), weights AS (
    SELECT age, product(r / (r - n)) AS weight
    FROM (SELECT DISTINCT age FROM notices) JOIN risks ON d > age AND r > n
    GROUP BY age
)
SELECT ano, count(*) AS n_reported, sum(coalesce(weight, 1)) AS n_expected,
    n_reported / n_expected AS completeness
FROM notices LEFT JOIN weights USING (age)
GROUP BY ano
