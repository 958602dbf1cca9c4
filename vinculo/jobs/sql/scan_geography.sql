SELECT 'municipality' AS level, code_muni::VARCHAR AS code, name_muni AS name, abbrev_state, geom
FROM municipalities
UNION ALL
SELECT 'state', abbrev_state, name_state, abbrev_state, geom FROM states
