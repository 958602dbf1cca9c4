SELECT * FROM infractions
