WITH dated AS (SELECT * FROM $advances WHERE opened_date IS NOT NULL),
starts AS (
    SELECT person_id, opened_date AS first_date
    FROM (SELECT DISTINCT person_id, opened_date FROM dated)
    QUALIFY coalesce(
        opened_date - lag(opened_date) OVER (PARTITION BY person_id ORDER BY opened_date) > 31, true
    )
)
SELECT dated.person_id, first_date, max(opened_date) AS last_date, count(*) AS disbursements,
       $total(amount) AS amount, $total(writeoff_amount) AS writeoff_amount
FROM dated ASOF JOIN starts ON dated.person_id = starts.person_id AND opened_date >= first_date
GROUP BY dated.person_id, first_date
