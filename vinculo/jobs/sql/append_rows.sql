SELECT * FROM infractions UNION ALL BY NAME SELECT * FROM infraction_updates
