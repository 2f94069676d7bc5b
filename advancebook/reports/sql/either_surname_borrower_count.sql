SELECT count(DISTINCT client_id) FILTER (status <> 'INACTIVO') AS borrowers
FROM $rated_clients
WHERE $fold(paternal) = 'BELMARAN' OR $fold(maternal) = 'TORVEDO'
