WITH RECURSIVE body AS (
    SELECT *, (length(line) - length(replace(line, '"', ''))) % 2 = 1 AS odd
    FROM ${repaired_file_lines}
    WHERE line_no > 1
), runs AS (
    -- A record has an even number of quotes, so one that starts at an odd line ends at the next.
    SELECT file_name, line_no,
        if(odd, lead(line_no) OVER (PARTITION BY file_name, odd ORDER BY line_no), line_no) AS ends
    FROM body
), candidates AS (
    SELECT m.file_name, m.line_no, ends, header,
        string_agg(line, chr(10) ORDER BY member) || ';' AS record
    FROM (SELECT *, unnest(range(line_no, ends + 1)) AS member FROM runs) m
    JOIN body b ON b.file_name = m.file_name AND b.line_no = member
    GROUP BY ALL
), sound AS (
    SELECT *, string_split(header, ';') AS names,
        regexp_extract_all(record, '("(?:[^"]|"")*"|[^";\n]*);', 1) AS pieces,
        [CASE WHEN p[1] = '"' THEN replace(p[2:-2], '""', '"') ELSE p END FOR p IN pieces] AS texts,
        [nullif(nullif(t, ''), 'NA') FOR t IN texts] AS fields
    FROM candidates
    WHERE regexp_full_match(record, '(("([^"]|"")*"|[^";\n]*);)*') AND len(pieces) = len(names)
), spanning AS MATERIALIZED (
    SELECT file_name, line_no, ends FROM sound WHERE ends > line_no
), reached AS (
    -- Reading goes from one record of several lines to the first that starts after it.
    SELECT file_name, min(line_no) AS line_no, min(ends) AS ends FROM spanning GROUP BY file_name
    UNION ALL
    SELECT s.file_name, min(s.line_no), min(s.ends)
    FROM reached r JOIN spanning s ON s.file_name = r.file_name AND s.line_no > r.ends
    GROUP BY s.file_name
), passed_over AS (
    SELECT file_name, unnest(range(line_no + 1, ends + 1)) AS line_no FROM reached
)
SELECT file_name, line_no,
    fields[list_position(names, 'cnpj_basico')] AS cnpj_basico,
    fields[list_position(names, 'cnpj_ordem')] AS cnpj_ordem,
    fields[list_position(names, 'cnpj_dv')] AS cnpj_dv,
    fields[list_position(names, 'matriz_filial')] AS matriz_filial,
    fields[list_position(names, 'situacao_cadastral')] AS situacao_cadastral,
    fields[list_position(names, 'data_situacao_cadastral')] AS data_situacao_cadastral,
    fields[list_position(names, 'data_inicio_atividade')] AS data_inicio_atividade,
    fields[list_position(names, 'cnae_fiscal_principal')] AS cnae_fiscal_principal,
    fields[list_position(names, 'cnae_fiscal_secundaria')] AS cnae_fiscal_secundaria,
    fields[list_position(names, 'cep')] AS cep,
    fields[list_position(names, 'uf')] AS uf,
    fields[list_position(names, 'municipio')] AS municipio
FROM sound ANTI JOIN passed_over USING (file_name, line_no)
