SELECT 'repair_wrapped_csv' AS output, count(*) AS n_rows FROM ${unwrap_record}
UNION ALL SELECT 'link_establishments', count(*) FROM ${filter_legal_entities}
UNION ALL SELECT 'build_release', count(*) FROM ${prepare_infractions}
UNION ALL SELECT 'cnpj_validity_report', count(*) FROM ${cnpj_validity_report}
UNION ALL SELECT 'coverage_overall', 1
UNION ALL SELECT 'coverage_by_year_state', count(*) FROM ${coverage_by_year_state}
UNION ALL SELECT 'validation_summary', 1
UNION ALL SELECT 'data_dictionary', 26
UNION ALL SELECT 'records_per_year', count(*) FROM ${records_per_year}
UNION ALL SELECT 'state_counts_complete', count(*) FROM states
