WITH rooted AS (
    SELECT *, cnpj_pad[:8] AS cnpj_root FROM ${named_notices} WHERE length(cnpj_pad) = 14
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY cnpj_root, tipo_infracao) AS n_of_type FROM rooted
)
SELECT cnpj_root, count(*) AS n_notices, count(DISTINCT cnpj_pad) AS n_establishments,
    count(DISTINCT nullif(uf, '')) AS n_states,
    min(data_auto) AS first_date, max(data_auto) AS last_date,
    sum(valor_auto) FILTER (moeda = 'Real' AND isfinite(valor_auto)) AS total_real,
    first(tipo_infracao ORDER BY n_of_type DESC, tipo_infracao)
        FILTER (tipo_infracao <> '') AS main_type
FROM counted
GROUP BY cnpj_root
