, amounts AS (
    SELECT *, lag(transaction_id) OVER w AS p_id, lag(oper_result) OVER w AS p_result,
           lag(amount_value) OVER w AS p_amount, lag(transaction_date) OVER w AS p_date
    FROM fact_amounts
    WINDOW w AS (PARTITION BY card_num ORDER BY transaction_date NULLS LAST, transaction_id)
),
proofs AS (
    SELECT 'blacklisted_passport' AS event_type, t.transaction_id, b.date::DATE::VARCHAR AS proof
    FROM fact t JOIN owners o ON o.card_num = t.card_num
    JOIN bl_fact b ON b.passport = o.passport_num AND b.date <= t.transaction_date::DATE
    UNION
    SELECT 'invalid_contract', t.transaction_id, a.account_num
    FROM fact t JOIN owners o ON o.card_num = t.card_num
    JOIN dim_accounts a ON a.client = o.client_id
    WHERE t.transaction_date IS NOT NULL
      AND (a.valid_to < t.transaction_date::DATE OR a.valid_to IS NULL)
    UNION
    SELECT 'city_hop', b.transaction_id, a.transaction_id
    FROM located a
    JOIN located b ON a.card_num = b.card_num
     AND a.transaction_date < b.transaction_date
     AND b.transaction_date <= a.transaction_date + INTERVAL 1 HOUR
    WHERE a.terminal_city <> b.terminal_city
    UNION
    SELECT 'amount_guess', transaction_id, p_id
    FROM amounts
    WHERE oper_result = 'SUCCESS' AND p_result = 'FAILURE' AND p_amount > amount_value
      AND transaction_date <= p_date + INTERVAL 20 MINUTE
)
SELECT p.event_type, p.transaction_id, p.proof, t.transaction_date AS event_dt,
       o.passport_num AS passport, t.card_num, t.amount_value
FROM proofs p JOIN fact_amounts t ON t.transaction_id = p.transaction_id
JOIN owners o ON o.card_num = t.card_num
WHERE o.passport_num IS NOT NULL
