SELECT terminal_id, terminal_type, terminal_city, terminal_address, effective_from
FROM terminal_hist
WHERE NOT deleted_flg AND effective_from <= DATE '2024-10-01' AND DATE '2024-10-01' <= effective_to
