WITH cited AS (
    SELECT cnpj_pad, cod_secao, list_sort(list(DISTINCT data_auto)) AS dates
    FROM ${classified_notices}
    WHERE regexp_matches(cnpj_pad, '[1-9]')
    GROUP BY ALL
), endings AS (
    SELECT cod_secao AS cnae_section_code,
        coalesce(
            dates[2],
            if(closed BETWEEN dates[1] AND DATE '2025-12-31', closed, DATE '2025-12-31')
        ) - dates[1] AS days,
        count(dates[2]) AS n_repeated, count(*) - count(dates[2]) AS n_censored
    FROM cited LEFT JOIN ${establishment_lives} ON cnpj_pad = cnpj
    GROUP BY ALL
), risks AS (
    SELECT cnae_section_code, days::INTEGER AS days,
        sum(n_repeated + n_censored) OVER (PARTITION BY cnae_section_code ORDER BY days DESC)::BIGINT
            AS n_at_risk,
        n_repeated, n_censored
    FROM endings
)
SELECT *,
    product(1 - n_repeated / n_at_risk) OVER (PARTITION BY cnae_section_code ORDER BY days) AS survival
FROM risks
