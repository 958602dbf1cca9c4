SELECT printf('BRINF_%06d', row_number() OVER (ORDER BY src_order)) AS record_id, src_order
FROM ${prepare_infractions}
