-- The fields of every line that holds a row, in all four delimited sources.
SELECT source, file_name, line_no, string_split(text, delimiter) AS fields
FROM (
    SELECT *, regexp_replace(line, '\r\z', '') AS text
    FROM (
        SELECT 'disbursement_lines' AS source, ';' AS delimiter, file_name, line_no, line
        FROM disbursement_lines
        UNION ALL SELECT 'client_lines', ',', file_name, line_no, $decode(line) FROM client_lines
        UNION ALL SELECT 'company_lines', ';', file_name, line_no, $decode(line) FROM company_lines
        UNION ALL SELECT 'issuer_lines', ';', file_name, line_no, $decode(line) FROM issuer_lines
    )
)
WHERE line_no > 1 AND trim(text, ' ') <> ''
