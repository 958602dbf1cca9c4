SELECT * FROM ${scan_establishments}
