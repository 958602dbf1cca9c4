SELECT src_order, codigo_municipio, code_muni, geom
FROM ${prepare_infractions} LEFT JOIN municipalities ON codigo_municipio = code_muni::VARCHAR
