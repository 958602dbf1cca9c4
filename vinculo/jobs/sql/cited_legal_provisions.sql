WITH clauses AS (
    SELECT src_order, cod_secao AS cnae_section_code,
        trim(unnest(string_split(regexp_replace(enquadramento_legal, '[ \t-\r]+', ' ', 'g'), ';')), ' ')
            AS clause
    FROM ${classified_notices}
), parsed AS (
    SELECT *, regexp_extract(
        translate(clause, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
        '^ART\. (\d{1,9}), § (\d{1,9})º, DA NORMA ([A-Z0-9-]+)(?:,|$)', ['a', 'p', 'n']
    ) AS parts
    FROM clauses WHERE clause <> ''
), cited AS (
    SELECT DISTINCT src_order, nullif(parts.n, '') AS norm, nullif(parts.a, '')::INTEGER AS article,
        nullif(parts.p, '')::INTEGER AS paragraph, cnae_section_code
    FROM parsed
), sized AS (
    SELECT *,
        count(DISTINCT src_order) OVER (PARTITION BY cnae_section_code) AS in_section,
        count(*) OVER (PARTITION BY norm, article, paragraph) / count(DISTINCT src_order) OVER ()
            AS usual_share
    FROM cited
)
SELECT norm, article, paragraph, cnae_section_code, count(*) AS n_records,
    count(*) / min(in_section) AS share, count(*) / min(in_section) / min(usual_share) AS lift
FROM sized
GROUP BY ALL
