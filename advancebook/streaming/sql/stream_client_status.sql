SELECT client_id, status, count(person_id) AS disbursements, count(*) FILTER (lost) AS writeoffs
FROM (SELECT DISTINCT client_id, status FROM $rated_clients WHERE client_id IS NOT NULL)
LEFT JOIN $advances ON person_id = client_id
GROUP BY ALL
