WITH companies AS (
    SELECT uf, cnpj_pad, count(*) AS n_notices,
        last(nome_razao_social ORDER BY data_auto, src_order) AS company_name
    FROM ${named_notices}
    GROUP BY uf, cnpj_pad
)
SELECT uf AS state_abbr,
    (row_number() OVER (PARTITION BY uf ORDER BY n_notices DESC, cnpj_pad))::INTEGER AS position,
    cnpj_pad, company_name, n_notices, n_notices / sum(n_notices) OVER (PARTITION BY uf) AS share
FROM companies
QUALIFY position <= 10
