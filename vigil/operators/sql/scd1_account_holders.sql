SELECT * FROM dim_clients
