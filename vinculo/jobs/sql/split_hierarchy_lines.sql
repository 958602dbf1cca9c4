WITH stripped AS (
    SELECT file_name, src_order, regexp_replace(line_text, '\r\z', '') AS record FROM cnae_lines
), headed AS (
    SELECT *, string_split(first_value(record) OVER file, '#') AS names
    FROM stripped
    WHERE record <> ''
    WINDOW file AS (PARTITION BY file_name ORDER BY src_order)
    QUALIFY row_number() OVER file > 1
)
SELECT *, regexp_extract_all(record || '#', '(?s)"(.*?)"#|([^#]*)#', 1) AS quoted,
    regexp_extract_all(record || '#', '(?s)"(.*?)"#|([^#]*)#', 2) AS bare,
    [concat(quoted[i], bare[i]) FOR i IN generate_series(1, len(bare))] AS texts,
    [nullif(nullif(trim(t, ' '), ''), 'NA') FOR t IN texts] AS fields,
    CASE WHEN len(texts) <> len(names) THEN 'field_count' END AS problem
FROM headed
