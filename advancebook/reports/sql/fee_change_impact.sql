WITH around AS (
    SELECT group_key, person_id, opened_date < DATE '2021-05-15' AS early,
           max(opened_date) OVER (PARTITION BY group_key, person_id) >= DATE '2021-05-15' AS stayed
    FROM $advances
    WHERE opened_date BETWEEN DATE '2021-02-14' AND DATE '2021-08-12'
)
SELECT group_key, count(*) FILTER (early) AS disbursements_before,
       count(*) FILTER (NOT early) AS disbursements_after,
       count(DISTINCT person_id) FILTER (early) AS borrowers_before,
       count(DISTINCT person_id) FILTER (early AND stayed) AS borrowers_kept,
       sum(if(early, -50, 75))::DECIMAL(25, 2) AS commission_change
FROM around
GROUP BY group_key
