SELECT total_rows AS total, unique_keys, duplicates FROM ${validation_summary}
