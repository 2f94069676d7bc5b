WITH persons AS (
    SELECT sum(amount) AS paid, sum(writeoff_amount) AS unpaid, count(*) OVER () AS n,
           row_number() OVER (ORDER BY sum(amount) DESC, person_id) AS place
    FROM disbursements
    GROUP BY person_id
),
bands AS (
    SELECT ((100 * place + n - 1) // n)::INT AS band, count(*) AS persons,
           $total(paid) AS amount, $total(unpaid) AS writeoff_amount
    FROM persons
    GROUP BY band
)
SELECT * EXCLUDE (so_far, overall), $pct(so_far, overall) AS cumulative_pct
FROM (
    SELECT *, sum(amount) OVER (ORDER BY band) AS so_far, sum(amount) OVER () AS overall
    FROM bands
)
