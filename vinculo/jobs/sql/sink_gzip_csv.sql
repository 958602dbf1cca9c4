SELECT ano, count(*) AS n_records FROM ${export_release_csv} GROUP BY ano
