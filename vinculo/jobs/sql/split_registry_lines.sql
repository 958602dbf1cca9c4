WITH stripped AS (
    SELECT file_name, src_order, regexp_replace(line_text, '\r\z', '') AS record FROM registry_lines
), headed AS (
    SELECT *, string_split(first_value(record) OVER file, ',') AS names
    FROM stripped
    WHERE record <> ''
    WINDOW file AS (PARTITION BY file_name ORDER BY src_order)
    QUALIFY row_number() OVER file > 1
)
SELECT *, regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS pieces,
    [CASE WHEN p[1] = '"' THEN replace(p[2:-2], '""', '"') ELSE p END FOR p IN pieces] AS texts,
    [nullif(nullif(trim(t, ' '), ''), 'NA') FOR t IN texts] AS fields,
    CASE
        WHEN NOT regexp_full_match(record || ',', '(("([^"]|"")*"|[^",]*),)*') THEN 'stray_quote'
        WHEN len(pieces) <> len(names) THEN 'field_count'
    END AS problem
FROM headed
