SELECT * EXCLUDE (src_order),
    printf('BRINF_%06d', row_number() OVER (ORDER BY src_order)) AS record_id
FROM ${drop_columns}
