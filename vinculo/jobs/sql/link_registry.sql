SELECT src_order, cnpj_pad, match_base_full, cnae_fiscal_principal, cnae_fiscal_secundaria
FROM ${linked_notices}
