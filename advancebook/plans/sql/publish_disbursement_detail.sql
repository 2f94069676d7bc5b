SELECT group_code, person_id, opened_month, amount, writeoff_amount, fee AS commission,
       company_name, city, status
FROM $advances
LEFT JOIN $company_names USING (group_key)
LEFT JOIN (SELECT client_id, status, min(city) AS city FROM $rated_clients GROUP BY ALL)
       ON client_id = person_id
