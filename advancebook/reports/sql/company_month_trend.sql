WITH months AS (
    SELECT group_key, opened_month, $total(fee) AS commission
    FROM $advances
    WHERE opened_date IS NOT NULL
    GROUP BY ALL
)
SELECT m.*, coalesce(p.commission, 0)::DECIMAL(25, 2) AS previous_commission,
       sum(m.commission) OVER (
           PARTITION BY m.group_key, year(m.opened_month) ORDER BY m.opened_month
       )::DECIMAL(25, 2) AS year_to_date,
       rank() OVER (PARTITION BY m.opened_month ORDER BY m.commission DESC)::INT AS rank
FROM months m
LEFT JOIN months p
       ON p.group_key = m.group_key AND p.opened_month + INTERVAL 1 MONTH = m.opened_month
