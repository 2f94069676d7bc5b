WITH loaded AS $loaded_rows,
advances AS (
    SELECT $fold(cells[1]) AS group_key, cells[2]::BIGINT AS person_id, cells[3] AS opened_text,
           cells[4]::DECIMAL(15, 2) AS amount, cells[6]::DECIMAL(15, 2) AS writeoff_amount
    FROM loaded
    WHERE source = 'disbursement_lines'
    UNION ALL
    SELECT group_key, person_id, opened_text, amount, writeoff_amount FROM $feed_advances
),
latest_notices AS (
    SELECT DISTINCT ON (group_key, person_id, opened_text, amount) *, $fold(group_code) AS group_key
    FROM writeoff_notices
    ORDER BY recorded_at DESC, notice_id DESC
),
paid AS (
    SELECT person_id, amount,
           if(notice_id IS NULL, a.writeoff_amount, n.writeoff_amount) AS written_off
    FROM advances a LEFT JOIN latest_notices n USING (group_key, person_id, opened_text, amount)
),
lending AS (
    SELECT person_id, count(*) AS advances, sum(amount) AS lent, sum(written_off) AS lost,
           bool_or(written_off > 0) AS blocked
    FROM paid
    GROUP BY person_id
),
changed AS (
    SELECT DISTINCT ON (client_id) client_id, first_name, middle_name, paternal, maternal, city
    FROM client_feed
    WHERE client_id IS NOT NULL
    ORDER BY recorded_at DESC, change_id DESC
),
register AS (
    SELECT * FROM changed
    UNION ALL
    SELECT try_cast(cells[1] AS BIGINT), cells[2], cells[3], cells[4], cells[5], cells[6]
    FROM loaded ANTI JOIN changed ON client_id = try_cast(cells[1] AS BIGINT)
    WHERE source = 'client_lines'
),
found AS (
    SELECT 'surname' AS request, * FROM register WHERE $fold(paternal) = 'ORDUNIGA'
    UNION ALL
    SELECT 'name', * FROM register WHERE $fold(first_name) = 'JUAN' AND $fold(paternal) = 'MARTINEZ'
    UNION ALL
    SELECT 'city', * FROM register WHERE $fold(city) LIKE 'PUEBLA%'
)
SELECT found.*,
       CASE WHEN blocked THEN 'BLOQUEADO' WHEN advances > 0 THEN 'ACTIVO' ELSE 'INACTIVO' END
           AS status,
       coalesce(advances, 0) AS disbursements, coalesce(lent, 0)::DECIMAL(25, 2) AS amount,
       coalesce(lost, 0)::DECIMAL(25, 2) AS writeoff_amount
FROM found LEFT JOIN lending ON person_id = client_id
