SELECT surname, count(*) AS clients,
       count(DISTINCT client_id) FILTER (status <> 'INACTIVO') AS borrowers,
       count(DISTINCT client_id) FILTER (
           client_id IN (SELECT person_id FROM $advances WHERE lost OR written_off_on IS NOT NULL)
       ) AS written_off
FROM (
    SELECT client_id, status, unnest(list_distinct([$fold(paternal), $fold(maternal)])) AS surname
    FROM $rated_clients
)
WHERE surname <> ''
GROUP BY surname
