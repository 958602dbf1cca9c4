SELECT src_order,
    fields[list_position(names, 'cod_cnae')] AS cod_cnae,
    fields[list_position(names, 'nm_cnae')] AS nm_cnae,
    fields[list_position(names, 'cod_classe')] AS cod_classe,
    fields[list_position(names, 'nm_classe')] AS nm_classe,
    fields[list_position(names, 'cod_grupo')] AS cod_grupo,
    fields[list_position(names, 'nm_grupo')] AS nm_grupo,
    fields[list_position(names, 'cod_divisao')] AS cod_divisao,
    fields[list_position(names, 'nm_divisao')] AS nm_divisao,
    fields[list_position(names, 'cod_secao')] AS cod_secao,
    fields[list_position(names, 'nm_secao')] AS nm_secao
FROM ${split_hierarchy_lines}
WHERE problem IS NULL
