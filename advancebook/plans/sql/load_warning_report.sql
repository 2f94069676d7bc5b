WITH checked AS $checked_fields
SELECT source, file_name, column_name, problem,
       count(*) AS line_count, min(line_no) AS first_line_no
FROM (
    SELECT source, file_name, line_no, column_name, problem FROM checked WHERE problem IS NOT NULL
    UNION
    SELECT source, file_name, line_no, NULL, 'field_count' FROM checked WHERE miscounted
)
GROUP BY ALL
