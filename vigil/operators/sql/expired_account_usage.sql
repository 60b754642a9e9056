SELECT a.account_num, a.valid_to, count(*) AS transactions,
       min(f.transaction_date) AS first_at, max(f.transaction_date) AS last_at
FROM fact f JOIN dim_cards c ON c.card_num = f.card_num
JOIN dim_accounts a ON a.account_num = c.account_num
WHERE f.transaction_date IS NOT NULL
  AND (a.valid_to IS NULL OR f.transaction_date::DATE > a.valid_to)
GROUP BY 1, 2
