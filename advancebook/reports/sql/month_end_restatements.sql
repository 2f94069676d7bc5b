WITH closes AS (
    SELECT close_date, epoch(close_date + 1) AS cutoff
    FROM unnest(['2022-03-31', '2022-04-30', '2022-05-31', '2022-06-30']::DATE[]) t (close_date)
),
known AS (
    SELECT close_date, a.*
    FROM closes, ($advances UNION ALL BY NAME $feed_advances) a
    WHERE feed_id IS NULL OR epoch(recorded_at) < cutoff
),
latest_notices AS (
    SELECT DISTINCT ON (close_date, group_key, person_id, opened_text, amount)
           *, $fold(group_code) AS group_key
    FROM closes JOIN writeoff_notices ON epoch(recorded_at) < cutoff
    ORDER BY recorded_at DESC, notice_id DESC
),
restated AS (
    SELECT close_date, opened_month, amount AS lent,
           if(notice_id IS NULL, k.writeoff_amount, n.writeoff_amount) AS written_off
    FROM known k
    LEFT JOIN latest_notices n USING (close_date, group_key, person_id, opened_text, amount)
),
totals AS (
    SELECT close_date, opened_month, count(*) AS disbursements, $total(lent) AS amount,
           $total(written_off) AS writeoff_amount
    FROM restated
    GROUP BY close_date, opened_month
)
SELECT *,
       if(close_date = DATE '2022-03-31', NULL,
          amount - lag(amount, 1, 0) OVER same_month)::DECIMAL(25, 2) AS amount_change,
       if(close_date = DATE '2022-03-31', NULL,
          writeoff_amount - lag(writeoff_amount, 1, 0) OVER same_month)::DECIMAL(25, 2)
           AS writeoff_change
FROM totals
WINDOW same_month AS (PARTITION BY opened_month ORDER BY close_date)
