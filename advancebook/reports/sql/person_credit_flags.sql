SELECT person_id, bool_or(lost)::INT AS has_writeoff, count(*) AS disbursements
FROM $advances
GROUP BY ALL
