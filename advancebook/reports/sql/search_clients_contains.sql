WITH clients AS $rated_clients
SELECT 'first_name' AS search, * FROM clients WHERE contains($fold(first_name), 'JUAN')
UNION ALL SELECT 'city', * FROM clients WHERE contains($fold(city), 'LEON')
