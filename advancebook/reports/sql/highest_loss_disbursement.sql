SELECT paternal, writeoff_amount, amount, $pct(writeoff_amount, amount) AS loss_pct
FROM client_records JOIN $advances ON person_id = client_id AND lost
ORDER BY loss_pct DESC NULLS LAST, $fold(paternal), writeoff_amount, amount, paternal
LIMIT 1
