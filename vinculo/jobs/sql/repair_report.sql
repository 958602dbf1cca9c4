SELECT file_name, n_colunas, n_registros,
    count(*) FILTER (NOT is_header AND record_no > n_registros) AS tail_lines,
    tail_lines > 0 AS incomplete_tail
FROM ${dump_lines}
GROUP BY file_name, n_colunas, n_registros
