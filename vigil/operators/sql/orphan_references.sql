SELECT 'unknown_card' AS kind,
       (SELECT count(*) FROM fact f WHERE f.card_num IS NULL
           OR NOT EXISTS (SELECT 1 FROM dim_cards c WHERE c.card_num = f.card_num)) AS rows
UNION ALL
SELECT 'unknown_terminal', (SELECT count(*) FROM located WHERE version_from IS NULL)
UNION ALL
SELECT 'unknown_account',
       (SELECT count(*) FROM dim_cards c WHERE c.account_num IS NULL
           OR NOT EXISTS (SELECT 1 FROM dim_accounts a WHERE a.account_num = c.account_num))
UNION ALL
SELECT 'unknown_client',
       (SELECT count(*) FROM dim_accounts a WHERE a.client IS NULL
           OR NOT EXISTS (SELECT 1 FROM dim_clients c WHERE c.client_id = a.client))
