WITH policies AS (SELECT unnest(['never_pad', 'pad_13', 'always_pad']) AS policy), keys AS (
    SELECT unnest(['never_pad', 'pad_13', 'always_pad']) AS policy,
        unnest([digits, cnpj_restored, cnpj_pad]) AS id, src_order
    FROM ${normalize_cnpj} SEMI JOIN ${prepare_infractions} USING (src_order)
)
SELECT policy, count(src_order) AS total_rows, count(cnpj_receita) AS matched_rows,
    count(DISTINCT cnpj_receita) AS matched_ids,
    matched_rows / nullif(total_rows, 0) AS prop_matched
FROM policies LEFT JOIN keys USING (policy) LEFT JOIN ${prepare_registry} ON id = cnpj_receita
GROUP BY policy
