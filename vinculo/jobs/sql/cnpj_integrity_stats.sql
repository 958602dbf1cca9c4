SELECT total_rows, rows_with_14_digits, prop_with_14_digits, unique_cnpjs FROM ${validation_summary}
