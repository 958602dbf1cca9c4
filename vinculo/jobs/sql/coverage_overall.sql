SELECT count(*) AS total_rows,
    count(*) FILTER (coded) AS rows_with_primary_cnae,
    count(*) FILTER (NOT coded) AS rows_without_primary_cnae,
    rows_with_primary_cnae / nullif(total_rows, 0) AS prop_with_primary_cnae
FROM ${linked_notices}
