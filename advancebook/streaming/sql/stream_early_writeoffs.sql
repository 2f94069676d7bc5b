SELECT DISTINCT feed_id, notice_id, person_id, amount, writeoff_amount,
       (micros // 86400000000)::INT AS days_between
FROM (
    SELECT feed_id, n.*, epoch_us(n.recorded_at) - epoch_us(a.recorded_at) AS micros
    FROM $feed_advances a
    JOIN (SELECT *, $fold(group_code) AS group_key FROM writeoff_notices) n
    USING (group_key, person_id, opened_text, amount)
)
WHERE writeoff_amount > 0 AND micros BETWEEN 0 AND 60 * 86400000000
