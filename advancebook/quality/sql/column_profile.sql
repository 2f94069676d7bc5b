WITH cells AS (
    SELECT 'disbursements' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM disbursements)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'client_records', * FROM (SELECT COLUMNS(*)::VARCHAR FROM client_records)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'companies', * FROM companies
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'issuers', * FROM issuers
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
),
declared AS (
    SELECT 'disbursements' AS table_name, column_name, column_type FROM (DESCRIBE disbursements)
    UNION ALL SELECT 'client_records', column_name, column_type FROM (DESCRIBE client_records)
    UNION ALL SELECT 'companies', column_name, column_type FROM (DESCRIBE companies)
    UNION ALL SELECT 'issuers', column_name, column_type FROM (DESCRIBE issuers)
)
SELECT table_name, column_name, count(cells.column_name) AS row_count,
       count(cells.column_name) - count(value) AS null_count,
       count(*) FILTER (value = '') AS empty_count,
       count(DISTINCT $fold(value)) AS distinct_count,
       max(length(value)) FILTER (column_type = 'VARCHAR')::INT AS max_length
FROM declared LEFT JOIN cells USING (table_name, column_name)
GROUP BY ALL
