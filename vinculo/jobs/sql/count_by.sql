SELECT uf, count(*) AS n FROM ${prepare_infractions} GROUP BY uf
