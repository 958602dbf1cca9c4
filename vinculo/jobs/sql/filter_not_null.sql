SELECT * FROM infractions WHERE data_auto IS NOT NULL
