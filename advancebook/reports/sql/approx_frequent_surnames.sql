SELECT $fold(paternal) AS surname, count(*) AS clients
FROM client_records
GROUP BY surname
HAVING count(*) * 100 >= (SELECT count(*) FROM client_records)
