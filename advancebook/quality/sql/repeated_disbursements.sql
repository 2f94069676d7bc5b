SELECT group_key, person_id, opened_date, amount, count(*) AS copies,
       (sum(amount) - amount)::DECIMAL(25, 2) AS excess_amount,
       (sum(fee) - fee)::DECIMAL(25, 2) AS excess_commission
FROM $advances
WHERE opened_date IS NOT NULL
GROUP BY group_key, person_id, opened_date, amount, fee
HAVING count(*) > 1
