WITH earned AS (
    SELECT month(opened_date)::INT AS month_number, min(strftime(opened_date, '%B')) AS month_name,
           min(c.company_name) AS company_name, $total(fee) AS commission
    FROM $advances LEFT JOIN companies c ON group_key = $fold(c.group_code)
    GROUP BY month_number, $fold(c.company_name)
)
SELECT *, row_number() OVER (
    PARTITION BY month_number ORDER BY commission DESC, $fold(company_name) NULLS FIRST
)::INT AS rank
FROM earned
QUALIFY rank <= 2
ORDER BY month_number NULLS FIRST, rank
