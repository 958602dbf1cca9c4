SELECT * EXCLUDE (geom) FROM ${attach_municipality}
