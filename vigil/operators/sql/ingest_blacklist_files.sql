SELECT * FROM stg_bl
