SELECT c.client_id,
       (SELECT count(*) FROM dim_accounts a WHERE a.client = c.client_id) AS accounts,
       (SELECT count(*) FROM dim_accounts a JOIN dim_cards k ON k.account_num = a.account_num
         WHERE a.client = c.client_id) AS cards,
       (SELECT count(*) FROM dim_accounts a WHERE a.client = c.client_id
          AND (a.valid_to IS NULL OR a.valid_to < DATE '2024-10-31')) AS ended_accounts,
       (SELECT count(*) FROM dim_accounts a JOIN dim_cards k ON k.account_num = a.account_num
          JOIN fact f ON f.card_num = k.card_num WHERE a.client = c.client_id) AS transactions
FROM dim_clients c
