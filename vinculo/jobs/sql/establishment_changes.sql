WITH sides AS (
    SELECT side, cnpj, nullif(uf_estab, '') AS uf,
        repeat('0', 2 - length(situacao_cadastral_estab))
            || nullif(situacao_cadastral_estab, '') AS status,
        repeat('0', 7 - length(cnae_fiscal_principal_estab))
            || nullif(cnae_fiscal_principal_estab, '') AS code
    FROM (
        SELECT 'old' AS side, * FROM ${project_with_suffix}
        UNION ALL
        SELECT 'new', * FROM ${prepare_establishments}
    )
)
SELECT cnpj,
    CASE WHEN o.side IS NULL THEN 'added' WHEN n.side IS NULL THEN 'removed' ELSE 'changed' END
        AS change,
    o.status AS old_status, n.status AS new_status, o.code AS old_code, n.code AS new_code,
    o.uf AS old_uf, n.uf AS new_uf
FROM (FROM sides WHERE side = 'old') o FULL JOIN (FROM sides WHERE side = 'new') n USING (cnpj)
WHERE change <> 'changed' OR [o.status, o.code, o.uf] IS DISTINCT FROM [n.status, n.code, n.uf]
