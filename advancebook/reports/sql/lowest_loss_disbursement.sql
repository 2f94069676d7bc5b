SELECT group_code, person_id, opened_text, amount, writeoff_text, writeoff_amount, opened_date,
       coalesce(written_off_on, DATE '2000-01-01') AS writeoff_date,
       $pct(writeoff_amount, amount) AS loss_pct
FROM $advances
WHERE lost
ORDER BY loss_pct NULLS FIRST, group_key, person_id, $fold(opened_text), amount,
         $fold(writeoff_text) NULLS FIRST, writeoff_amount, group_code, opened_text, writeoff_text
LIMIT 1
