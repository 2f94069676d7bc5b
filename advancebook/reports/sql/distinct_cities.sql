SELECT min(c.city) AS city FROM client_records c GROUP BY $fold(c.city) ORDER BY $fold(c.city)
