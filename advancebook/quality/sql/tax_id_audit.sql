WITH judged AS (
    SELECT group_code, regexp_replace(tax_id, '[" ]', '', 'g') AS tax_id_clean,
           CASE WHEN coalesce(tax_id_clean, '') = '' THEN 'missing'
                WHEN regexp_full_match($fold(tax_id_clean), '[A-Z&]{3,4}\d{6}[A-Z\d]{3}') THEN 'ok'
                ELSE 'malformed' END AS verdict
    FROM companies
)
SELECT *, CASE WHEN verdict = 'ok' THEN
    count(DISTINCT $fold(group_code)) OVER (PARTITION BY $fold(tax_id_clean))
END AS codes_sharing
FROM judged
