WITH cited AS (SELECT cnpj_pad, ano, count(*) AS n FROM ${named_notices} GROUP BY ALL), years AS (
    SELECT cnpj_pad, unnest(generate_series(min(ano), max(ano)))::INTEGER AS ano
    FROM cited
    GROUP BY cnpj_pad
)
SELECT cnpj_pad, ano, coalesce(n, 0) AS n_notices,
    (coalesce(sum(n) OVER earlier, 0) + n_notices)::BIGINT AS n_to_date,
    ano - max(if(n > 0, ano, NULL)) OVER earlier AS years_since_previous
FROM years LEFT JOIN cited USING (cnpj_pad, ano)
WINDOW earlier AS (
    PARTITION BY cnpj_pad ORDER BY ano ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
