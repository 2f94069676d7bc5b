SELECT * FROM $rated_clients WHERE starts_with($fold(city), 'LEON')
