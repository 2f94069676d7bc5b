SELECT '"Apellido_Paterno","Cantidad_personas","Pers c/disp"' AS line, true AS is_header
UNION ALL
SELECT concat('"', min(paternal), '","', count(*), '","', count_if(status <> 'INACTIVO'), '"'),
       false
FROM $rated_clients
GROUP BY $fold(paternal)
