SELECT terminal_id, terminal_type, terminal_city, terminal_address, file_date AS effective_from,
       DATE '5999-12-31' AS effective_to, FALSE AS deleted_flg
FROM (SELECT *, row_number() OVER (PARTITION BY terminal_id ORDER BY file_date) AS rn FROM snaps)
WHERE rn = 1
