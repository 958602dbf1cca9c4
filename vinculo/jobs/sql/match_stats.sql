SELECT total_rows, matched_rows, prop_matched_rows FROM ${validation_summary}
