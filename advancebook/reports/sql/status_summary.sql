SELECT status, count(DISTINCT client_id) AS clients,
       count(*) FILTER (a.amount > 0) AS disbursements, $total(a.amount) AS amount,
       count(*) FILTER (lost) AS writeoffs, $total(a.writeoff_amount) AS writeoff_amount
FROM $rated_clients LEFT JOIN $advances a ON person_id = client_id
GROUP BY ALL
ORDER BY clients DESC, status
