SELECT *, 'kept' AS action
FROM client_records ANTI JOIN client_feed USING (client_id)
UNION ALL
SELECT * EXCLUDE (change_id, recorded_at),
       if(client_id IN (SELECT client_id FROM client_records), 'updated', 'inserted')
FROM client_feed
WHERE client_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY recorded_at DESC, change_id DESC) = 1
