SELECT * FROM infractions ORDER BY src_order LIMIT 10
