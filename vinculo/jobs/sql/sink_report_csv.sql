SELECT * REPLACE (nullif(state_abbr, 'NA') AS state_abbr) FROM ${coverage_by_year_state}
