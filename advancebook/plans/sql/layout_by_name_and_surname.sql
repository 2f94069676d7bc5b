SELECT *, $fold(first_name) AS first_name_key, $fold(paternal) AS paternal_key FROM client_records
