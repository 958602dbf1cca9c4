SELECT src_order,
    fields[list_position(names, 'cnpj_receita')] AS cnpj_receita,
    fields[list_position(names, 'cnae_fiscal_principal')] AS cnae_fiscal_principal,
    fields[list_position(names, 'cnae_fiscal_secundaria')] AS cnae_fiscal_secundaria
FROM ${split_registry_lines}
WHERE problem IS NULL
