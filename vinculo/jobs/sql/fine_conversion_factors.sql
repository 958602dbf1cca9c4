SELECT currency, year(data_auto) * 100 + month(data_auto) AS year_month, base_month, factor, method,
    count(*) AS n_fines
FROM ${explained_fine_amounts}
WHERE method <> 'no_amount'
GROUP BY ALL
