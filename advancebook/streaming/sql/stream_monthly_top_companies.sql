SELECT opened_month,
       row_number() OVER (PARTITION BY opened_month ORDER BY sum(fee) DESC, group_key)::INT AS rank,
       group_key, company_name, $total(fee) AS commission
FROM $feed_advances LEFT JOIN $company_names USING (group_key)
WHERE opened_date IS NOT NULL
GROUP BY opened_month, group_key, company_name
QUALIFY rank <= 2
