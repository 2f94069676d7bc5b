WITH milestones AS $client_milestones,
starts AS (
    SELECT client_id, 'INACTIVO' AS status, NULL::DATE AS valid_from FROM milestones
    UNION ALL
    SELECT client_id, 'ACTIVO', opened FROM milestones WHERE opened < coalesce(blocked, 'infinity')
    UNION ALL
    SELECT client_id, 'BLOQUEADO', blocked FROM milestones WHERE blocked IS NOT NULL
)
SELECT *, lead(valid_from) OVER (PARTITION BY client_id ORDER BY valid_from NULLS FIRST) AS valid_to
FROM starts
