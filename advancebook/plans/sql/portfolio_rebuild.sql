WITH loaded AS $loaded_rows,
paid AS (
    SELECT cells[2] AS person, $date(cells[3]) AS opened_date,
           try_cast(cells[4] AS DECIMAL(15, 2)) AS amount,
           try_cast(cells[6] AS DECIMAL(15, 2)) AS writeoff_amount
    FROM loaded
    WHERE source = 'disbursement_lines'
),
registers AS (
    SELECT 'client_records' AS table_name,
           CASE WHEN cells[1] IN (SELECT person FROM paid WHERE writeoff_amount > 0)
                THEN 'BLOQUEADO'
                WHEN cells[1] IN (SELECT person FROM paid) THEN 'ACTIVO'
                ELSE 'INACTIVO' END AS segment
    FROM loaded WHERE source = 'client_lines'
    UNION ALL
    SELECT 'companies', if(regexp_matches(cells[4], '[^" ]'), 'with_tax_id', 'without_tax_id')
    FROM loaded WHERE source = 'company_lines'
    UNION ALL
    SELECT 'issuers', 'Otro' FROM loaded WHERE source = 'issuer_lines'
)
SELECT 'disbursements' AS table_name, $fee(opened_date)::INT::VARCHAR AS segment,
       count(*) AS row_count, $total(amount) AS amount, $total(writeoff_amount) AS writeoff_amount
FROM paid
GROUP BY segment
UNION ALL
SELECT table_name, segment, count(*), NULL, NULL FROM registers GROUP BY table_name, segment
