-- The smallest name of every folded company code.
SELECT $fold(group_code) AS group_key, min(company_name) AS company_name
FROM companies
WHERE group_code IS NOT NULL
GROUP BY group_key
