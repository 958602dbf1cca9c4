SELECT CASE WHEN COLUMNS('.*')::VARCHAR <> 'NA' THEN COLUMNS('.*') END AS '\0'
FROM ${build_release}
