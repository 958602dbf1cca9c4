SELECT matched_rows FROM ${establishment_link_audit}
