WITH curves AS (
    SELECT opened_month AS vintage, age::INT AS age_months, $total(amount) AS amount,
           coalesce(sum(writeoff_amount) FILTER (
               lost AND date_diff('month', opened_date, written_off_on) <= age
           ), 0)::DECIMAL(25, 2) AS writeoff_amount
    FROM (SELECT *, unnest(range(13)) AS age FROM $advances WHERE opened_date IS NOT NULL)
    GROUP BY opened_month, age
)
SELECT *, $pct(writeoff_amount, amount) AS loss_pct FROM curves
