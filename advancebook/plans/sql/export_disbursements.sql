SELECT concat_ws(',', '"' || group_code || '"', person_id, '"' || opened_text || '"', amount,
                 coalesce('"' || writeoff_text || '"', 'NULL'),
                 coalesce(writeoff_amount::VARCHAR, 'NULL')) AS line
FROM disbursements
