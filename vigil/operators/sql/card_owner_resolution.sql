SELECT c.card_num, c.account_num, a.client, cl.client_id, cl.passport_num,
       cl.client_id IS NOT NULL AS resolved
FROM dim_cards c
LEFT JOIN dim_accounts a ON a.account_num = c.account_num
LEFT JOIN dim_clients cl ON cl.client_id = a.client
