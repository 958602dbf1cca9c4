WITH establishments AS (
    SELECT *, row_number() OVER (ORDER BY file_name, record_no) AS src_order
    FROM ${scan_establishments}
)
SELECT * FROM ${project_with_suffix}
