WITH reversed AS (
    SELECT group_key, person_id, -amount AS amount, opened_date AS reversed_date,
           count(*) AS reversals
    FROM $advances a
    WHERE a.amount < 0
    GROUP BY ALL
)
SELECT r.*, max(opened_date) FILTER (a.amount > 0) AS paid_date,
       (reversed_date - paid_date)::INT AS days_after, sum(a.amount) < 0 AS over_reversed
FROM reversed r
JOIN $advances a ON a.group_key = r.group_key AND a.person_id = r.person_id
                AND abs(a.amount) = r.amount
WHERE reversed_date IS NULL OR coalesce(opened_date <= reversed_date, a.amount > 0)
GROUP BY r.group_key, r.person_id, r.amount, reversed_date, reversals
