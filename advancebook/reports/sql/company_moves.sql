WITH visits AS (
    SELECT DISTINCT person_id, opened_date, group_key AS to_key
    FROM $advances
    WHERE opened_date IS NOT NULL AND group_key <> ''
)
SELECT from_key, to_key, count(*) AS moves, count(DISTINCT person_id) AS persons
FROM (
    SELECT *, lag(to_key) OVER (PARTITION BY person_id ORDER BY opened_date, to_key) AS from_key
    FROM visits
)
WHERE from_key <> to_key
GROUP BY ALL
