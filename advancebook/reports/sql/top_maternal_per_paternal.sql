WITH pairs AS (
    SELECT min(paternal) AS paternal, min(maternal) AS maternal, $total(amount) AS amount
    FROM client_records LEFT JOIN disbursements ON person_id = client_id
    GROUP BY $fold(paternal), $fold(maternal)
)
SELECT DISTINCT ON ($fold(paternal)) *, 1 AS rank
FROM pairs
ORDER BY amount DESC, $fold(maternal) NULLS FIRST
