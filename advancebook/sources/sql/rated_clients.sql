-- Every client row with its credit status.
SELECT *,
       CASE WHEN client_id IN (SELECT person_id FROM disbursements WHERE writeoff_amount > 0)
            THEN 'BLOQUEADO'
            WHEN client_id IN (SELECT person_id FROM disbursements) THEN 'ACTIVO'
            ELSE 'INACTIVO' END AS status
FROM client_records
