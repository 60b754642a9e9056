, located_amounts AS (
    SELECT l.*, f.amount_value FROM located l JOIN fact_amounts f USING (transaction_id)
)
SELECT terminal_city AS city, transaction_date::DATE AS day, count(*) AS operations,
       count(DISTINCT card_num) AS cards,
       coalesce(sum(amount_value) FILTER (WHERE oper_result = 'SUCCESS'), 0)::DECIMAL(28,2) AS success_amount
FROM located_amounts
WHERE terminal_city IS NOT NULL
GROUP BY 1, 2
