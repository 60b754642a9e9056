SELECT * FROM stg_tx
