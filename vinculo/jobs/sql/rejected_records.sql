SELECT source, file_name, record_no, src_order, problem, record AS raw_text
FROM (
    SELECT 'establishment_dump' AS source, * FROM ${split_dump_records}
    UNION ALL BY NAME
    SELECT 'establishment_dump' AS source, file_name, src_order, line AS record,
        'unterminated' AS problem
    FROM ${dump_lines}
    WHERE NOT is_header AND record_no > n_registros
    UNION ALL BY NAME
    SELECT 'registry_lines' AS source, * FROM ${split_registry_lines}
    UNION ALL BY NAME
    SELECT 'cnae_lines' AS source, * FROM ${split_hierarchy_lines}
)
WHERE problem IS NOT NULL
