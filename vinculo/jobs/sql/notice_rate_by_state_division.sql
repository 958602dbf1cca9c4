SELECT e.uf AS state_abbr, e.code[:2] AS division, count(DISTINCT e.cnpj) AS n_establishments,
    count(DISTINCT n.cnpj_pad) AS n_cited, count(n.src_order) AS n_notices,
    n_cited / n_establishments AS prop_cited
FROM ${first_establishments} e LEFT JOIN ${prepare_infractions} n ON e.cnpj = n.cnpj_pad
GROUP BY state_abbr, division
