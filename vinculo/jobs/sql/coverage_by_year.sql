SELECT ano AS year, count(code) / count(*) AS prop FROM ${linked_notices} GROUP BY ano
