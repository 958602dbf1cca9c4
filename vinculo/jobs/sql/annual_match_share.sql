SELECT ano, true AS tem_cnae, count(code) AS n, n / count(*) AS prop
FROM ${linked_notices}
GROUP BY ano
HAVING n > 0
