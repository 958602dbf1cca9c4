SELECT ano, count(*) AS n_records FROM ${prepare_infractions} GROUP BY ano ORDER BY ano
