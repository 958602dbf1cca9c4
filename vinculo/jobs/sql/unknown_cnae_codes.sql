WITH uses AS (
    SELECT code, true AS is_primary FROM ${keyed_registry} WHERE code IS NOT NULL
    UNION ALL
    SELECT code, false FROM ${listed_secondary_codes}
)
SELECT code, count(*) FILTER (is_primary) AS n_primary,
    count(*) FILTER (NOT is_primary) AS n_secondary
FROM uses ANTI JOIN ${prepare_cnae_dictionary} ON code = cod_cnae
GROUP BY code
