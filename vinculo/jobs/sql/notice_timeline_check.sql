SELECT src_order, if(data_auto < opened, 'before_opening', 'after_closing') AS finding,
    opened, closed,
    if(data_auto < opened, opened - data_auto, data_auto - closed)::INTEGER AS days_off
FROM ${prepare_infractions} JOIN ${establishment_lives} ON cnpj_pad = cnpj
WHERE data_auto < opened OR data_auto > closed
