SELECT *, (opened_date - blocked_date)::INT AS days_after
FROM (
    SELECT group_code, person_id, opened_date, amount, writeoff_amount,
           min(if(lost, written_off_on, NULL)) OVER (PARTITION BY person_id) AS blocked_date
    FROM $advances
)
WHERE opened_date > blocked_date
