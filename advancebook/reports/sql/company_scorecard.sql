WITH lending AS (
    SELECT group_key, company_name, count(person_id) AS disbursements,
           count(DISTINCT person_id) AS borrowers, $total(amount) AS amount,
           $total(fee) AS commission, $total(writeoff_amount) AS writeoff_amount
    FROM $advances FULL JOIN $company_names USING (group_key)
    GROUP BY ALL
)
SELECT *, (commission - writeoff_amount)::DECIMAL(25, 2) AS net_result,
       $pct(writeoff_amount, amount) AS loss_pct
FROM lending
