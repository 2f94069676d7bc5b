WITH dated AS (
    SELECT *, min(opened_month) OVER (PARTITION BY person_id) AS cohort
    FROM $advances
    WHERE opened_date IS NOT NULL
),
sizes AS (SELECT cohort, count(DISTINCT person_id) AS cohort_size FROM dated GROUP BY cohort)
SELECT cohort, date_diff('month', cohort, opened_month)::INT AS months_since, cohort_size,
       count(DISTINCT person_id) AS borrowers, $total(amount) AS amount
FROM dated JOIN sizes USING (cohort)
GROUP BY ALL
