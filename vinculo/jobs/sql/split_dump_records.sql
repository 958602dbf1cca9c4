SELECT *, string_split(header, ';') AS names,
    regexp_extract_all(record || ';', '("(?:[^"]|"")*"|[^";]*);', 1) AS pieces,
    [CASE WHEN p[1] = '"' THEN replace(p[2:-2], '""', '"') ELSE p END FOR p IN pieces] AS texts,
    [nullif(nullif(t, ''), 'NA') FOR t IN texts] AS fields,
    CASE
        WHEN NOT regexp_full_match(record || ';', '(("([^"]|"")*"|[^";]*);)*') THEN 'stray_quote'
        WHEN len(pieces) <> len(names) THEN 'field_count'
    END AS problem
FROM ${unwrap_record} JOIN ${dump_headers} USING (file_name)
