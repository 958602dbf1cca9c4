WITH figures AS (
    SELECT codigo_municipio, count(*) AS n_records, count(DISTINCT cnpj_pad) AS n_ids,
        min(ano) AS first_year, max(ano) AS last_year
    FROM ${prepare_infractions}
    GROUP BY ALL
)
SELECT code_muni, abbrev_state, n_records, n_ids, first_year, last_year, geom
FROM municipalities LEFT JOIN figures ON codigo_municipio = code_muni::VARCHAR
