SELECT src_order, cnpj_pad, match_base_full FROM ${linked_notices}
