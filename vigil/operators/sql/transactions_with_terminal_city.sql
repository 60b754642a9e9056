SELECT transaction_id, transaction_date, terminal, terminal_type, terminal_city, version_from
FROM located
