WITH classified AS ${classified_notices}
SELECT level, code, count(*) AS n_notices, count(DISTINCT cnpj_pad) AS n_ids
FROM (
    SELECT cnpj_pad, unnest(['subclass', 'class', 'group', 'division', 'section']) AS level,
        unnest([code, cod_classe, cod_grupo, cod_divisao, cod_secao]) AS code
    FROM classified
)
GROUP BY level, code
UNION ALL
SELECT 'total', NULL, count(*), count(DISTINCT cnpj_pad) FROM classified
