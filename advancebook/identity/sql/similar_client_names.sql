WITH names AS (
    SELECT trim($fold(city), ' ') AS city_key,
           concat(trim($fold(first_name), ' '), '|', trim($fold(paternal), ' '), '|',
                  trim($fold(maternal), ' ')) AS name,
           count(*) AS rows
    FROM client_records
    GROUP BY ALL
)
SELECT city_key, a.name AS name_a, b.name AS name_b, a.rows AS rows_a, b.rows AS rows_b
FROM names a JOIN names b USING (city_key)
-- levenshtein counts bytes, of which one character has up to four, so it only narrows the search.
WHERE CASE WHEN a.name < b.name AND abs(length(a.name) - length(b.name)) <= 1
            AND levenshtein(a.name, b.name) <= 4
      THEN list_bool_or([
          left(a.name, i) = left(b.name, i)
          AND (substr(a.name, i + 2) IN (substr(b.name, i + 1), substr(b.name, i + 2))
               OR substr(a.name, i + 1) = substr(b.name, i + 2))
          FOR i IN range(length(a.name) + 1)
      ]) END
