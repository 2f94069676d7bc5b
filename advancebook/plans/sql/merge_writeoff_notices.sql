WITH latest AS (
    SELECT *, $fold(group_code) AS group_key
    FROM writeoff_notices
    QUALIFY row_number() OVER (
        PARTITION BY group_key, person_id, opened_text, amount
        ORDER BY recorded_at DESC, notice_id DESC
    ) = 1
)
SELECT a.group_code, person_id, opened_text, amount,
       if(notice_id IS NULL, a.writeoff_text, latest.writeoff_text) AS writeoff_text,
       if(notice_id IS NULL, a.writeoff_amount, latest.writeoff_amount) AS writeoff_amount,
       notice_id
FROM $advances a
LEFT JOIN latest USING (group_key, person_id, opened_text, amount)
