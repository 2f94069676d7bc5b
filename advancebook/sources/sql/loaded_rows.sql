-- One row per line, with its repaired values in column order and its number of warnings.
SELECT source, file_name, line_no,
       list(value ORDER BY place) AS cells,
       (count(problem) + bool_or(miscounted)::INT)::INT AS warnings
FROM $checked_fields
GROUP BY source, file_name, line_no
