WITH homes AS (
    SELECT client_id, status, min($fold(city)) AS city_key
    FROM $rated_clients
    WHERE client_id IS NOT NULL
    GROUP BY ALL
),
levels AS (
    SELECT ['city_status', 'city', 'status', 'total'][grouping(city_key, status) + 1] AS level,
           city_key, status, count(DISTINCT client_id) AS clients,
           count(person_id) AS disbursements,
           $total(amount) AS amount, $total(writeoff_amount) AS writeoff_amount
    FROM homes LEFT JOIN disbursements ON person_id = client_id
    GROUP BY CUBE (city_key, status)
)
SELECT *, $pct(writeoff_amount, amount) AS loss_pct FROM levels WHERE clients > 0
