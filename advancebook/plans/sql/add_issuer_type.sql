SELECT *, 'Otro' AS entity_type FROM issuers
