WITH joined AS (
    SELECT file_name, record_no, n_colunas, string_agg(line, chr(10) ORDER BY src_order) AS wrapped
    FROM ${dump_lines}
    WHERE NOT is_header AND record_no <= n_registros
    GROUP BY file_name, record_no, n_colunas
), cut AS (
    SELECT *, substr(wrapped, 1, length(wrapped) - 3 * (n_colunas - 1)) AS quoted FROM joined
)
SELECT file_name, record_no,
    replace(regexp_replace(regexp_replace(quoted, '\A"', ''), '"\z', ''), '""', '"') AS record
FROM cut
