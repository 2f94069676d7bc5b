SELECT * FROM $rated_clients
