SELECT src_order, candidate, is_valid FROM ${validate_cnpj} WHERE source = 'infractions'
