SELECT 'person' AS kind, person_id, NULL::VARCHAR AS group_key, count(*) AS disbursements,
       $total(amount) AS amount, $total(writeoff_amount) AS writeoff_amount
FROM disbursements ANTI JOIN client_records ON client_id = person_id
GROUP BY person_id
UNION ALL
SELECT 'company', NULL, group_key, count(*), $total(amount), $total(writeoff_amount)
FROM $advances ANTI JOIN $company_names USING (group_key)
GROUP BY group_key
