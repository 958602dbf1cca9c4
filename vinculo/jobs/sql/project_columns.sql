SELECT cnpj_receita, cnae_fiscal_principal, cnae_fiscal_secundaria FROM registry
