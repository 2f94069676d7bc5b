SELECT change_id, f.client_id, count(DISTINCT c.client_id) AS namesakes,
       count(DISTINCT c.client_id) FILTER (status = 'BLOQUEADO') AS blocked_namesakes
FROM client_feed f
LEFT JOIN $rated_clients c
       ON $fold(f.first_name) = $fold(c.first_name)
      AND $fold(f.paternal) = $fold(c.paternal)
      AND coalesce($fold(f.maternal), '') = coalesce($fold(c.maternal), '')
      AND $fold(f.city) = $fold(c.city)
      AND f.client_id IS DISTINCT FROM c.client_id
GROUP BY change_id, f.client_id
