SELECT cells[1]::BIGINT AS client_id, cells[2] AS first_name, cells[3] AS middle_name,
       cells[4] AS paternal, cells[5] AS maternal, cells[6] AS city, warnings
FROM $loaded_rows
WHERE source = 'client_lines'
