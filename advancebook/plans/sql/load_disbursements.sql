SELECT cells[1] AS group_code, cells[2]::BIGINT AS person_id, cells[3] AS opened_text,
       cells[4]::DECIMAL(15, 2) AS amount, cells[5] AS writeoff_text,
       cells[6]::DECIMAL(15, 2) AS writeoff_amount, warnings
FROM $loaded_rows
WHERE source = 'disbursement_lines'
