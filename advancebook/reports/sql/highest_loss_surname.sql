WITH surnames AS (
    SELECT min(paternal) AS paternal,
           $total(amount) AS amount, $total(writeoff_amount) AS writeoff_amount
    FROM client_records JOIN disbursements ON person_id = client_id
    GROUP BY $fold(paternal)
)
SELECT *, $pct(writeoff_amount, amount) AS loss_pct
FROM surnames
ORDER BY loss_pct DESC NULLS LAST, $fold(paternal)
LIMIT 1
