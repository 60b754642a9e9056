SELECT terminal, transaction_date::DATE AS day, count(*) AS operations,
       count(*) FILTER (WHERE oper_result = 'FAILURE') AS failures,
       coalesce(sum(amount_value) FILTER (WHERE oper_result = 'SUCCESS'), 0)::DECIMAL(28,2) AS success_amount
FROM fact_amounts
WHERE terminal IS NOT NULL AND transaction_date IS NOT NULL
GROUP BY 1, 2
