SELECT *, $fold(paternal) AS paternal_key FROM client_records
