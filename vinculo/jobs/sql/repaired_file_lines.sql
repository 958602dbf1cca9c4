WITH texts AS (
    SELECT file_name, string_split(string_agg(record, chr(10) ORDER BY record_no), chr(10)) AS lines
    FROM ${repair_wrapped_csv}
    GROUP BY file_name
)
SELECT file_name, lines[1] AS header, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
FROM texts
