WITH findings AS (
    SELECT uf AS state_abbr,
        CASE
            WHEN coalesce(codigo_municipio, '') = '' THEN 'missing'
            WHEN code_muni IS NULL THEN 'unknown'
            WHEN abbrev_state = uf THEN 'ok'
            ELSE 'other_state'
        END AS finding,
        count(*) AS n, count(DISTINCT codigo_municipio) AS n_codes
    FROM ${prepare_infractions} LEFT JOIN municipalities ON codigo_municipio = code_muni::VARCHAR
    GROUP BY ALL
)
SELECT *, n / sum(n) OVER (PARTITION BY state_abbr) AS prop FROM findings
