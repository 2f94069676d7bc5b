SELECT *, count(*) OVER (PARTITION BY client_id) AS copies
FROM client_records
WHERE client_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY client_id
    ORDER BY len([text FOR text IN [first_name, middle_name, paternal, maternal, city]
                  IF text <> '']) DESC,
             first_name, middle_name NULLS FIRST, paternal, maternal NULLS FIRST, city
) = 1
