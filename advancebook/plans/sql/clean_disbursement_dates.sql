SELECT *, $date(opened_text) AS opened_date,
       coalesce($date(writeoff_text), DATE '2000-01-01') AS writeoff_date
FROM disbursements
