SELECT * EXCLUDE (text),
       len(list_intersect(
           regexp_split_to_array($fold(text), '[^A-Z0-9]'), ['JUAN', 'LOPEZ', 'LEON']
       ))::INT AS matched
FROM (
    SELECT *, concat_ws(' ', first_name, middle_name, paternal, maternal, city) AS text
    FROM client_records
)
WHERE matched >= 2
