SELECT * REPLACE (code_muni::VARCHAR AS code_muni) FROM ${drop_geometry}
