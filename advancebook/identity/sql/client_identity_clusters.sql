WITH RECURSIVE signed AS (
    SELECT DISTINCT client_id,
           [coalesce(trim($fold(text), ' '), '')
            FOR text IN [first_name, middle_name, paternal, maternal, city]] AS signature
    FROM client_records
    WHERE client_id IS NOT NULL
),
links AS (
    SELECT a.client_id AS one, b.client_id AS other FROM signed a JOIN signed b USING (signature)
),
reached AS (
    SELECT client_id, client_id AS origin FROM signed
    UNION
    SELECT other, origin FROM reached JOIN links ON one = client_id AND origin < other
)
SELECT client_id, cluster_id, count(*) OVER cluster AS cluster_size,
       bool_or(client_id IN (SELECT person_id FROM disbursements WHERE writeoff_amount > 0))
           OVER cluster AS any_blocked
FROM (SELECT client_id, min(origin) AS cluster_id FROM reached GROUP BY client_id)
WINDOW cluster AS (PARTITION BY cluster_id)
