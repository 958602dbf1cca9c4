WITH offenders AS (
    SELECT *, list_distinct(regexp_extract_all(upper(nome_razao_social), '[^ ]+')) AS words
    FROM (SELECT DISTINCT nome_razao_social, uf FROM ${linked_notices} WHERE NOT match_base_full)
), traders AS (
    SELECT src_order, uf, list_distinct(regexp_extract_all(upper(nome_fantasia), '[^ ]+')) AS words
    FROM establishments
)
SELECT nome_razao_social, uf, src_order AS establishment_order,
    count(*) / (o.size + t.size - count(*)) AS similarity
FROM (SELECT * EXCLUDE (words), len(words) AS size, unnest(words) AS word FROM offenders) o
JOIN (SELECT * EXCLUDE (words), len(words) AS size, unnest(words) AS word FROM traders) t
    USING (uf, word)
GROUP BY nome_razao_social, uf, src_order, o.size, t.size
HAVING similarity >= 0.6
