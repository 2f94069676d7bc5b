SELECT client_id, count(*) AS pairs,
       $total(amount) AS amount, $total(writeoff_amount) AS writeoff_amount
FROM client_records JOIN disbursements ON person_id = client_id
GROUP BY client_id
