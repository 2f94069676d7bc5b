-- Every disbursement with its folded code, dates and fee.
SELECT *,
       $fold(group_code) AS group_key,
       $date(opened_text) AS opened_date,
       date_trunc('month', opened_date)::DATE AS opened_month,
       nullif($date(writeoff_text), DATE '2000-01-01') AS written_off_on,
       coalesce(writeoff_amount > 0, false) AS lost,
       $fee(opened_date) AS fee
FROM disbursements
