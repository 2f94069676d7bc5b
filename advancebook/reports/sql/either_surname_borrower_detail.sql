WITH cohort AS (
    SELECT client_id, maternal, paternal
    FROM client_records
    WHERE $fold(paternal) = 'BELMARAN' OR $fold(maternal) = 'TORVEDO'
)
SELECT cohort.* FROM cohort JOIN disbursements ON person_id = client_id
