WITH clients AS $rated_clients
SELECT 'name_and_surname' AS search, * FROM clients
WHERE $fold(first_name) = 'MARIBEL' AND $fold(paternal) = 'PEREZ'
UNION ALL
SELECT 'both_surnames', * FROM clients
WHERE $fold(paternal) = 'RAMIREZ' AND $fold(maternal) = 'GONZALEZ'
UNION ALL
SELECT 'surname_and_city', * FROM clients
WHERE $fold(paternal) = 'JUAREZ' AND $fold(city) = 'PUEBLA'
