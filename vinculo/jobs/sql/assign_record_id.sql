SELECT src_order, row_number() OVER (ORDER BY src_order) AS record_no,
    printf('BRINF_%06d', record_no) AS record_id
FROM infractions
