SELECT min(paternal) AS paternal, min(maternal) AS maternal, count(*) AS clients,
       count(*) FILTER (
           client_id IN (SELECT person_id FROM disbursements GROUP BY ALL HAVING sum(amount) <> 0)
       ) AS borrowers
FROM client_records
WHERE $fold(paternal) = 'RUIZ' AND $fold(maternal) = 'GONZALEZ'
HAVING count(*) > 0
