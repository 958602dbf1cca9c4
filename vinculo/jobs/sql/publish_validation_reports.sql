SELECT report, year, state_abbr, n_raw, n_pad, valid_pad, n, n_with_primary_cnae,
    n_without_primary_cnae, prop_with_primary_cnae
FROM (
    SELECT 'diag_valid_cnpj' AS report, * FROM ${cnpj_validity_report}
    UNION ALL BY NAME
    SELECT 'qualidade_geral' AS report, total_rows AS n,
        rows_with_primary_cnae AS n_with_primary_cnae,
        rows_without_primary_cnae AS n_without_primary_cnae, prop_with_primary_cnae
    FROM ${coverage_overall}
    UNION ALL BY NAME
    SELECT 'qualidade_ano_uf' AS report, * FROM ${sink_report_csv}
)
