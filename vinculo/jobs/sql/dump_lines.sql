WITH stripped AS (
    SELECT file_name, src_order, regexp_replace(line_text, '\r\z', '') AS line
    FROM establishment_dump
), headed AS (
    SELECT *, first_value(line) OVER file AS header, row_number() OVER file = 1 AS is_header
    FROM stripped
    WINDOW file AS (PARTITION BY file_name ORDER BY src_order)
), flagged AS (
    SELECT *, len(string_split(header, ','))::INTEGER AS n_colunas,
        NOT is_header AND ends_with(line, repeat(',NA', n_colunas - 1)) AS is_end
    FROM headed
)
SELECT *,
    (sum(is_end::INTEGER) OVER (PARTITION BY file_name ORDER BY src_order)
        - is_end::INTEGER + 1)::BIGINT AS record_no,
    (sum(is_end::INTEGER) OVER (PARTITION BY file_name))::BIGINT AS n_registros
FROM flagged
