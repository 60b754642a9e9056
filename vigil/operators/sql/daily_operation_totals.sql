SELECT transaction_date::DATE AS day, oper_type, oper_result, count(*) AS operations,
       sum(amount_value)::DECIMAL(28,2) AS amount,
       count(*) FILTER (WHERE amount_value IS NULL) AS bad_amounts
FROM fact_amounts WHERE transaction_date IS NOT NULL
GROUP BY 1, 2, 3
