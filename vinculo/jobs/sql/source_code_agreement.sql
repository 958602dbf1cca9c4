WITH companies AS (
    SELECT id, first(code ORDER BY src_order) AS code
    FROM ${keyed_registry}
    WHERE id IS NOT NULL
    GROUP BY id
), outcomes AS (
    SELECT
        CASE
            WHEN e.cnpj IS NULL THEN 'registry_only'
            WHEN r.id IS NULL THEN 'establishments_only'
            WHEN r.code IS NULL OR e.code IS NULL THEN 'code_missing'
            WHEN r.code = e.code THEN 'same_code'
            WHEN r.code[:2] = e.code[:2] THEN 'same_division'
            ELSE 'different'
        END AS outcome,
        count(*) AS n
    FROM companies r FULL JOIN ${first_establishments} e ON r.id = e.cnpj
    GROUP BY ALL
)
SELECT *, n / sum(n) OVER () AS prop FROM outcomes
