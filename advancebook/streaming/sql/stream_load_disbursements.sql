SELECT file_name, count(*) AS disbursements, count(*) FILTER (warnings > 0) AS warned,
       count(*) FILTER (opened_date IS NULL) AS undated,
       $total(paid) AS amount, $total(fee) AS commission
FROM (
    SELECT file_name, warnings, cells[4]::DECIMAL(15, 2) AS paid,
           $date(cells[3]) AS opened_date, $fee(opened_date) AS fee
    FROM $loaded_rows
    WHERE source = 'disbursement_lines'
)
GROUP BY file_name
