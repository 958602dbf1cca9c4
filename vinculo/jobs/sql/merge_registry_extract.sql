WITH stored AS (SELECT *, true AS found FROM ${prepare_registry}), delivered AS (
    WITH registry AS (SELECT *, NULL::DATE AS data_referencia FROM ${scan_registry})
    SELECT *, true AS found FROM ${prepare_registry}
)
SELECT coalesce(d.cnpj_receita, s.cnpj_receita) AS cnpj_receita,
    if(d.found, d.cnae_fiscal_principal, s.cnae_fiscal_principal) AS cnae_fiscal_principal,
    if(d.found, d.cnae_fiscal_secundaria, s.cnae_fiscal_secundaria) AS cnae_fiscal_secundaria,
    CASE
        WHEN s.found IS NULL THEN 'inserted'
        WHEN d.found IS NULL THEN 'kept'
        WHEN d.cnae_fiscal_principal IS NOT DISTINCT FROM s.cnae_fiscal_principal
            AND d.cnae_fiscal_secundaria IS NOT DISTINCT FROM s.cnae_fiscal_secundaria
            THEN 'unchanged'
        ELSE 'updated'
    END AS action
FROM stored s FULL JOIN delivered d ON s.cnpj_receita IS NOT DISTINCT FROM d.cnpj_receita
