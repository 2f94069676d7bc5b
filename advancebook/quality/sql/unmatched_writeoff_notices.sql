WITH paid AS ($advances UNION ALL BY NAME $feed_advances)
SELECT notice_id, n.group_code, person_id, opened_text, n.amount, n.writeoff_amount,
       CASE WHEN bool_or(paid.amount = n.amount) THEN 'in_feed'
            WHEN count(paid.amount) > 0 THEN 'other_amount'
            ELSE 'no_such_advance' END AS reason
FROM (SELECT DISTINCT *, $fold(group_code) AS group_key FROM writeoff_notices) n
LEFT JOIN paid USING (group_key, person_id, opened_text)
GROUP BY notice_id, n.group_code, person_id, opened_text, n.amount, n.writeoff_amount
HAVING count(*) FILTER (paid.amount = n.amount AND feed_id IS NULL) = 0
