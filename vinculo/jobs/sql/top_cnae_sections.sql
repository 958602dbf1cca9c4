SELECT nm_secao AS cnae_section_description, count(*) AS n
FROM ${classified_notices}
WHERE cod_secao IS NOT NULL
GROUP BY nm_secao
ORDER BY n DESC, nm_secao NULLS LAST
LIMIT 10
