SELECT *, $date(opened_text) AS opened_date, $fee(opened_date) AS commission
FROM disbursements
