SELECT total_unique, matched_unique, prop_unique FROM ${validation_summary}
