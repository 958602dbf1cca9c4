SELECT src_order, nominal_reais, base_month, constant_reais FROM ${explained_fine_amounts}
