SELECT src_order, cnpj_pad,
    max(data_auto) OVER (company RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        AS previous_date,
    count(*) OVER (company RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS n_prior,
    count(*) OVER (company RANGE BETWEEN 1826 PRECEDING AND 1 PRECEDING) AS n_prior_5y
FROM ${named_notices}
WINDOW company AS (PARTITION BY cnpj_pad ORDER BY data_auto - DATE '1970-01-01')
