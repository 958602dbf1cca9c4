SELECT total_rows AS total, missing_municipality_code, prop_missing_municipality_code
FROM ${validation_summary}
