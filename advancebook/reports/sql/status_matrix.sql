WITH cells AS (
    SELECT $fold(c.company_status) AS status_key, status, min(c.company_status) AS company_status,
           count(DISTINCT group_key) AS companies, count(DISTINCT client_id) AS clients,
           count(*) AS disbursements, $total(amount) AS amount
    FROM $advances
    JOIN $rated_clients ON client_id = person_id
    JOIN companies c ON group_key = $fold(c.group_code)
    GROUP BY ALL
)
SELECT company_status,
       row_number() OVER (PARTITION BY status ORDER BY status_key NULLS FIRST)::INT AS rank,
       status, companies, clients, disbursements, amount
FROM cells
ORDER BY status_key NULLS FIRST, status
