-- Every record of the disbursement feed once, with its folded code, opening date and fee.
SELECT DISTINCT *,
       $fold(group_code) AS group_key,
       $date(opened_text) AS opened_date,
       date_trunc('month', opened_date)::DATE AS opened_month,
       $fee(opened_date) AS fee
FROM disbursement_feed
