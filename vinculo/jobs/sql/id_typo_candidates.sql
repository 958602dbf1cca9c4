WITH unmatched AS (
    SELECT cnpj_pad, count(*) AS n_notices
    FROM ${linked_notices}
    WHERE NOT match_base_full AND length(cnpj_pad) = 14
    GROUP BY ALL
), retyped AS (
    SELECT *, cnpj_pad[:place - 1] || unnest(range(10)) || cnpj_pad[place + 1:] AS candidate
    FROM (SELECT *, unnest(generate_series(1, 14)) AS place FROM unmatched)
)
SELECT cnpj_pad, candidate, place::INTEGER AS position, n_notices
FROM retyped JOIN ${prepare_registry} ON candidate = cnpj_receita
