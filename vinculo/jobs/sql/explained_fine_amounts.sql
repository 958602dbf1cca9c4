SELECT src_order, data_auto, moeda, valor_auto, currency, amount * worth AS nominal_reais,
    base_month, factor, amount * factor AS constant_reais,
    CASE
        WHEN amount IS NULL THEN 'no_amount'
        WHEN factor IS NOT NULL THEN 'price_index'
        WHEN data_auto IS NULL THEN 'no_date'
        WHEN is_known THEN 'no_price_level'
        ELSE 'unknown_currency'
    END AS method
FROM (SELECT *, if(isfinite(valor_auto), valor_auto, NULL) AS amount FROM infractions)
JOIN ${money_values}
    ON moeda IS NOT DISTINCT FROM stated_in AND data_auto IS NOT DISTINCT FROM stated_on
