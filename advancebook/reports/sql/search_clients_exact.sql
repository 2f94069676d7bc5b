WITH clients AS $rated_clients
SELECT 'common_surname' AS search, * FROM clients WHERE $fold(paternal) = 'LOPEZ'
UNION ALL SELECT 'compound_surname', * FROM clients WHERE $fold(paternal) = 'DE MARIA Y CAMPOS'
UNION ALL SELECT 'first_name', * FROM clients WHERE $fold(first_name) = 'JUAN'
UNION ALL SELECT 'city', * FROM clients WHERE $fold(city) = 'LEON'
