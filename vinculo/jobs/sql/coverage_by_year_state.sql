SELECT ano AS year, uf AS state_abbr, count(*) AS n, count(code) AS n_with_primary_cnae,
    count(code) / count(*) AS prop_with_primary_cnae
FROM ${linked_notices}
GROUP BY ano, uf
