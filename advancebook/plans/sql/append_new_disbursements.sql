SELECT opened_month, count(*) AS disbursements, count(feed_id) AS appended,
       $total(amount) AS amount, $total(fee) AS commission
FROM ($advances UNION ALL BY NAME $feed_advances)
GROUP BY opened_month
