WITH paid AS (FROM disbursements UNION ALL BY NAME FROM disbursement_feed)
SELECT DISTINCT *
FROM (
    SELECT client_id, status AS old_status,
           CASE WHEN client_id IN (SELECT person_id FROM paid WHERE writeoff_amount > 0)
                THEN 'BLOQUEADO'
                WHEN client_id IN (SELECT person_id FROM paid) THEN 'ACTIVO'
                ELSE 'INACTIVO' END AS new_status
    FROM $rated_clients
)
WHERE old_status <> new_status
