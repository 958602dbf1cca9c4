WITH stated AS (
    SELECT DISTINCT moeda, data_auto, nullif(upper(trim(moeda, ' ')), '') AS label,
        year(data_auto) * 100 + month(data_auto) AS month
    FROM (SELECT moeda, data_auto FROM infractions UNION SELECT moeda, data_auto FROM infraction_updates)
), rates AS (
    SELECT upper(trim(moeda, ' ')) AS name, valid_from, units_per_real, src_order
    FROM currency_rates
    WHERE isfinite(units_per_real) AND units_per_real > 0
), named AS (
    SELECT stated.*, coalesce(name || ' ' || valid_from, label) AS currency, units_per_real
    FROM stated LEFT JOIN rates ON valid_from <= data_auto AND coalesce(label, name) = name
    QUALIFY row_number() OVER (PARTITION BY moeda, data_auto ORDER BY valid_from DESC, src_order) = 1
), usable AS (
    SELECT year_month,
        if(isfinite(price_level) AND price_level > 0, price_level, NULL) AS level,
        if(isfinite(fiscal_unit_reais) AND fiscal_unit_reais > 0, fiscal_unit_reais, NULL) AS unit
    FROM price_index
), prices AS (
    SELECT month, arg_max(level, year_month) AS level, arg_max(unit, year_month) AS unit
    FROM (SELECT DISTINCT month FROM stated) JOIN usable ON year_month <= month
    GROUP BY month
)
SELECT moeda AS stated_in, data_auto AS stated_on, currency,
    (SELECT max(year_month) FROM usable WHERE level IS NOT NULL) AS base_month,
    label IS NOT DISTINCT FROM 'UNIDADE FISCAL' OR units_per_real IS NOT NULL AS is_known,
    if(label = 'UNIDADE FISCAL', unit, 1 / units_per_real) AS worth,
    worth * ((SELECT arg_max(level, year_month) FROM usable) / prices.level) AS factor
FROM named LEFT JOIN prices USING (month)
