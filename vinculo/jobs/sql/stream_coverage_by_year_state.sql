SELECT * FROM ${coverage_by_year_state}
