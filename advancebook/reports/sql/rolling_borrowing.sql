SELECT DISTINCT person_id, opened_date,
       count(*) OVER recent AS disbursements_30d,
       sum(amount) OVER recent::DECIMAL(25, 2) AS amount_30d,
       (opened_date - max(opened_date) OVER earlier)::INT AS days_since_previous
FROM (SELECT *, opened_date - DATE '1970-01-01' AS day FROM $advances WHERE opened_date IS NOT NULL)
WINDOW recent AS (PARTITION BY person_id ORDER BY day RANGE 29 PRECEDING),
       earlier AS (
           PARTITION BY person_id ORDER BY day RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
       )
