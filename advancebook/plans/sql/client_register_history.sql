WITH starting AS (
    SELECT *, [first_name, middle_name, paternal, maternal, city] AS texts,
           count(*) OVER (PARTITION BY client_id) AS versions
    FROM (SELECT DISTINCT * FROM client_records WHERE client_id IS NOT NULL)
),
counted AS (
    SELECT DISTINCT ON (client_id, recorded_at) *,
           [first_name, middle_name, paternal, maternal, city] AS texts
    FROM client_feed
    WHERE client_id IS NOT NULL
    ORDER BY change_id DESC
),
changes AS (
    SELECT c.*
    FROM counted c LEFT JOIN starting s ON s.client_id = c.client_id AND s.versions = 1
    QUALIFY c.texts IS DISTINCT FROM
        coalesce(lag(c.texts) OVER (PARTITION BY c.client_id ORDER BY recorded_at), s.texts)
)
SELECT client_id, first_name, middle_name, paternal, maternal, city, change_id,
       recorded_at AS valid_from,
       lead(recorded_at) OVER (PARTITION BY client_id ORDER BY recorded_at) AS valid_to
FROM changes
UNION ALL
SELECT client_id, first_name, middle_name, paternal, maternal, city, NULL, NULL,
       (SELECT min(recorded_at) FROM changes WHERE changes.client_id = starting.client_id)
FROM starting
