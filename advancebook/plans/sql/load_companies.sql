SELECT cells[1] AS group_code, cells[2] AS company_status, cells[3] AS company_name,
       cells[4] AS tax_id, warnings
FROM $loaded_rows
WHERE source = 'company_lines'
