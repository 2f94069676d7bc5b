-- One row per line and declared column, with the repaired value as text and its problem, if any.
SELECT source, file_name, line_no, column_name, place,
       len(fields) <> if(source = 'company_lines', 4, 6) AS miscounted,
       coalesce(fields[place], '') AS raw,
       CASE kind WHEN 'whole' THEN ($whole(raw))::VARCHAR
                 WHEN 'money' THEN ($cents(raw))::VARCHAR
                 ELSE left(raw, max_length) END AS parsed,
       CASE WHEN raw <> '\N' THEN coalesce(parsed, '0')
            WHEN required THEN if(kind = 'text', '', '0') END AS value,
       CASE WHEN raw = '\N' THEN if(required, 'required_null', NULL)
            WHEN parsed IS NULL THEN 'bad_number'
            WHEN length(raw) > max_length THEN 'too_long' END AS problem
FROM $split_lines
JOIN (VALUES
    ('disbursement_lines', 1, 'group_code', 'text', 255, true),
    ('disbursement_lines', 2, 'person_id', 'whole', NULL, true),
    ('disbursement_lines', 3, 'opened_text', 'text', 11, true),
    ('disbursement_lines', 4, 'amount', 'money', NULL, true),
    ('disbursement_lines', 5, 'writeoff_text', 'text', 11, false),
    ('disbursement_lines', 6, 'writeoff_amount', 'money', NULL, false),
    ('client_lines', 1, 'client_id', 'whole', NULL, false),
    ('client_lines', 2, 'first_name', 'text', 255, true),
    ('client_lines', 3, 'middle_name', 'text', 255, false),
    ('client_lines', 4, 'paternal', 'text', 255, true),
    ('client_lines', 5, 'maternal', 'text', 255, false),
    ('client_lines', 6, 'city', 'text', 100, true),
    ('company_lines', 1, 'group_code', 'text', 10, false),
    ('company_lines', 2, 'company_status', 'text', 20, false),
    ('company_lines', 3, 'company_name', 'text', 100, false),
    ('company_lines', 4, 'tax_id', 'text', 20, false),
    ('issuer_lines', 1, 'entity', 'text', 255, false),
    ('issuer_lines', 2, 'legal_name', 'text', 255, false),
    ('issuer_lines', 3, 'rating_sp', 'text', 255, false),
    ('issuer_lines', 4, 'rating_md', 'text', 255, false),
    ('issuer_lines', 5, 'rating_ft', 'text', 255, false),
    ('issuer_lines', 6, 'rating_hr', 'text', 255, false)
) AS declared (source, place, column_name, kind, max_length, required) USING (source)
