WITH sited AS (
    SELECT * REPLACE (nullif(codigo_municipio, '') AS codigo_municipio) FROM ${named_notices}
), marked AS (
    SELECT *, coalesce(data_auto - lag(data_auto) OVER site > 45, true) AS opens
    FROM sited
    WINDOW site AS (PARTITION BY cnpj_pad, codigo_municipio ORDER BY data_auto, src_order)
), numbered AS (
    SELECT *,
        sum(opens::INTEGER) OVER (PARTITION BY cnpj_pad, codigo_municipio ORDER BY data_auto)::INTEGER
            AS episode_no
    FROM marked
)
SELECT cnpj_pad, codigo_municipio, episode_no, min(data_auto) AS first_date,
    max(data_auto) AS last_date, count(*) AS n_records,
    count(DISTINCT (num_ai, data_auto)) AS n_notices,
    count(DISTINCT nullif(tipo_infracao, '')) AS n_types, min(src_order) AS first_src_order
FROM numbered
GROUP BY ALL
