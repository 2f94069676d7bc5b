WITH cohort AS (FROM client_records WHERE 'MARTINEZ' IN ($fold(paternal), $fold(maternal)))
SELECT (SELECT count(*) FROM cohort) AS clients,
       count(DISTINCT person_id) AS borrowers,
       count(DISTINCT person_id) FILTER (lost OR written_off_on IS NOT NULL) AS written_off
FROM $advances SEMI JOIN cohort ON client_id = person_id
