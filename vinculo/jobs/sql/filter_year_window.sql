SELECT * FROM infractions WHERE year(data_auto) BETWEEN 1981 AND 2025
