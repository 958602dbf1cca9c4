SELECT *
FROM infractions
QUALIFY row_number() OVER (PARTITION BY num_ai, cpf_cnpj, data_auto ORDER BY src_order) = 1
