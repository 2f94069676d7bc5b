WITH ids AS (
    SELECT client_id, count(*) AS copies,
           count(DISTINCT [$fold(first_name), $fold(middle_name), $fold(paternal), $fold(maternal),
                           $fold(city)]) AS variants
    FROM client_records
    GROUP BY client_id
),
codes AS (
    SELECT $fold(group_code) AS group_key, count(*) AS copies,
           count(DISTINCT [$fold(company_status), $fold(company_name), $fold(tax_id)]) AS variants
    FROM companies
    GROUP BY group_key
)
SELECT 'client' AS kind, client_id, NULL::VARCHAR AS group_key, copies, variants,
       count(person_id) AS disbursements, $total(amount * copies - amount) AS excess_amount
FROM ids LEFT JOIN disbursements ON person_id = client_id
WHERE client_id IS NOT NULL AND copies > 1
GROUP BY client_id, copies, variants
UNION ALL
SELECT 'company', NULL, group_key, copies, variants,
       count(person_id), $total(amount * copies - amount)
FROM codes LEFT JOIN $advances USING (group_key)
WHERE group_key IS NOT NULL AND copies > 1
GROUP BY group_key, copies, variants
