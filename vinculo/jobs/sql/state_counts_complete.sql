SELECT abbrev_state, n AS n_records, geom FROM states LEFT JOIN ${count_by} ON abbrev_state = uf
