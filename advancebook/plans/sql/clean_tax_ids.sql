SELECT *, regexp_replace(tax_id, '[" ]', '', 'g') AS tax_id_clean
FROM companies
