SELECT card_num, transaction_date::DATE AS day, count(*) AS operations,
       count(*) FILTER (WHERE oper_result = 'FAILURE') AS failures,
       min(transaction_date) AS first_at, max(transaction_date) AS last_at,
       max(amount_value) AS max_amount
FROM fact_amounts
WHERE card_num IS NOT NULL AND transaction_date IS NOT NULL
GROUP BY 1, 2
