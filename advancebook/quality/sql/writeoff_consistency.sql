SELECT *
FROM (
    SELECT group_code, person_id, opened_text, amount, writeoff_text, writeoff_amount,
           unnest([if(lost AND written_off_on IS NULL, 'amount_without_date', NULL),
                   if(NOT lost AND written_off_on IS NOT NULL, 'date_without_amount', NULL),
                   if(written_off_on < opened_date, 'before_opening', NULL),
                   if(lost AND writeoff_amount > amount, 'exceeds_amount', NULL)]) AS problem
    FROM $advances
)
WHERE problem IS NOT NULL
