SELECT cells[1] AS entity, cells[2] AS legal_name, cells[3] AS rating_sp, cells[4] AS rating_md,
       cells[5] AS rating_ft, cells[6] AS rating_hr, warnings
FROM $loaded_rows
WHERE source = 'issuer_lines'
