WITH latest_notices AS (
    SELECT DISTINCT ON (group_key, person_id, opened_text, amount) *, $fold(group_code) AS group_key
    FROM writeoff_notices
    ORDER BY recorded_at DESC, notice_id DESC
),
paid AS (
    SELECT person_id, amount,
           if(notice_id IS NULL, a.writeoff_amount, n.writeoff_amount) AS written_off
    FROM ($advances UNION ALL BY NAME $feed_advances) a
    LEFT JOIN latest_notices n USING (group_key, person_id, opened_text, amount)
),
register AS (
    SELECT client_id FROM client_records ANTI JOIN client_feed USING (client_id)
    UNION ALL
    SELECT DISTINCT client_id FROM client_feed WHERE client_id IS NOT NULL
),
rated AS (
    SELECT client_id,
           CASE WHEN client_id IN (SELECT person_id FROM paid WHERE written_off > 0)
                THEN 'BLOQUEADO'
                WHEN client_id IN (SELECT person_id FROM paid) THEN 'ACTIVO'
                ELSE 'INACTIVO' END AS status
    FROM register
)
SELECT status, count(DISTINCT client_id) AS clients,
       count(*) FILTER (paid.amount > 0) AS disbursements, $total(paid.amount) AS amount,
       count(*) FILTER (written_off > 0) AS writeoffs, $total(written_off) AS writeoff_amount
FROM rated LEFT JOIN paid ON person_id = client_id
GROUP BY status
ORDER BY clients DESC, status
