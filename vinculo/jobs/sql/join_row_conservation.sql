SELECT rows_before, rows_after FROM ${establishment_link_audit}
