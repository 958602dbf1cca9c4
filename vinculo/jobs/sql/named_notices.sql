SELECT * FROM ${prepare_infractions} WHERE regexp_matches(cnpj_pad, '[1-9]')
