WITH unplaced AS (
    SELECT *, regexp_extract(trim(codigo_municipio, ' '), '\A0*([0-9]+)(\.0+)?\z', 1) AS typed,
        regexp_extract_all(translate(strip_accents(upper(nome_municipio)), './', ''), '[\pL\pN]+')
            AS words
    FROM ${prepare_infractions} ANTI JOIN municipalities ON codigo_municipio = code_muni::VARCHAR
), known AS (
    SELECT *, code_muni::VARCHAR AS code,
        regexp_extract_all(translate(strip_accents(upper(name_muni)), './', ''), '[\pL\pN]+')
            AS map_words
    FROM municipalities
), fits AS (
    SELECT *,
        (SELECT list(code_muni) FROM known WHERE code = typed) AS whole,
        (SELECT list(code_muni) FROM known WHERE code[:6] = typed) AS short,
        (
            SELECT list(code_muni) FROM known
            WHERE map_words = words AND len(map_words) > 0
                AND upper(abbrev_state) = upper(trim(uf, ' '))
        ) AS named
    FROM unplaced
)
SELECT src_order, codigo_municipio,
    CASE 1
        WHEN len(whole) THEN 'reformatted'
        WHEN len(short) THEN 'six_digits'
        WHEN len(named) THEN 'name_in_state'
        ELSE 'none'
    END AS method,
    CASE 1 WHEN len(whole) THEN whole[1] WHEN len(short) THEN short[1] WHEN len(named) THEN named[1]
    END AS code_muni
FROM fits
