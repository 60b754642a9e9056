, ordered AS (
    SELECT transaction_id, transaction_date, card_num, oper_result, amount_value,
           lag(oper_result) OVER w AS p_result, lag(amount_value) OVER w AS p_amount,
           lag(transaction_date) OVER w AS p_date
    FROM fact_amounts
    WINDOW w AS (PARTITION BY card_num ORDER BY transaction_date NULLS LAST, transaction_id)
),
hits AS (
    SELECT * FROM ordered
    WHERE oper_result = 'SUCCESS' AND p_result = 'FAILURE' AND p_amount > amount_value
      AND transaction_date <= p_date + INTERVAL 20 MINUTE
)
SELECT DISTINCT h.transaction_date AS event_dt, o.passport_num AS passport, o.fio, o.phone,
       'amount_guess' AS event_type, DATE '2024-10-31' AS report_dt
FROM hits h JOIN owners o ON o.card_num = h.card_num
WHERE o.passport_num IS NOT NULL
