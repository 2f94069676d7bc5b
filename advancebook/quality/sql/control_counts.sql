SELECT count(group_key) AS disbursement_codes, count(DISTINCT group_key) AS distinct_codes,
       count(person_id) AS person_ids,
       (SELECT count(client_id) FROM client_records) AS client_ids,
       (SELECT count(c.group_code) FROM companies c) AS company_codes
FROM $advances
