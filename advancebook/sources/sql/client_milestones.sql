-- Every client id with its first opening date and its first dated loss.
SELECT client_id, min(opened_date) AS opened, min(written_off_on) FILTER (lost) AS blocked
FROM (SELECT DISTINCT client_id FROM client_records WHERE client_id IS NOT NULL)
LEFT JOIN $advances ON person_id = client_id
GROUP BY client_id
