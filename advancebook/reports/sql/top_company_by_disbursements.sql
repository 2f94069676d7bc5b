SELECT min(c.group_code) AS group_code, min(c.company_name) AS company_name,
       count(*) AS disbursements
FROM companies c JOIN $advances ON group_key = $fold(c.group_code)
GROUP BY group_key, $fold(c.company_name)
ORDER BY count(*) DESC, group_key, $fold(c.company_name) NULLS FIRST
LIMIT 1
