WITH milestones AS $client_milestones,
months AS (
    SELECT opened_month AS month_start FROM $advances JOIN milestones ON client_id = person_id
    UNION
    SELECT date_trunc('month', blocked)::DATE FROM milestones
)
SELECT month_start,
       CASE WHEN blocked < month_start THEN 'BLOQUEADO'
            WHEN opened < month_start THEN 'ACTIVO' ELSE 'INACTIVO' END AS from_status,
       CASE WHEN blocked <= last_day(month_start) THEN 'BLOQUEADO'
            WHEN opened <= last_day(month_start) THEN 'ACTIVO' ELSE 'INACTIVO' END AS to_status,
       count(*) AS clients
FROM milestones JOIN months ON month_start IS NOT NULL
GROUP BY ALL
