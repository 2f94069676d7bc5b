SELECT feed_id, person_id, group_code, amount, earlier_writeoffs, earlier_loss
FROM $feed_advances
JOIN (
    SELECT person_id, count(*) AS earlier_writeoffs, $total(writeoff_amount) AS earlier_loss
    FROM $advances
    WHERE lost
    GROUP BY person_id
) USING (person_id)
