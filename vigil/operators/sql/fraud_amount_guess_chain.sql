, ordered AS (
    SELECT transaction_id, transaction_date, card_num, oper_result, amount_value,
           lag(oper_result, 1) OVER w AS r1, lag(amount_value, 1) OVER w AS a1,
           lag(oper_result, 2) OVER w AS r2, lag(amount_value, 2) OVER w AS a2,
           lag(oper_result, 3) OVER w AS r3, lag(amount_value, 3) OVER w AS a3,
           lag(transaction_date, 3) OVER w AS d3
    FROM fact_amounts
    WINDOW w AS (PARTITION BY card_num ORDER BY transaction_date NULLS LAST, transaction_id)
),
hits AS (
    SELECT * FROM ordered
    WHERE oper_result = 'SUCCESS' AND r1 = 'FAILURE' AND r2 = 'FAILURE' AND r3 = 'FAILURE'
      AND a3 > a2 AND a2 > a1 AND a1 > amount_value
      AND transaction_date <= d3 + INTERVAL 20 MINUTE
)
SELECT DISTINCT h.transaction_date AS event_dt, o.passport_num AS passport, o.fio, o.phone,
       'amount_guess_chain' AS event_type, DATE '2024-10-31' AS report_dt
FROM hits h JOIN owners o ON o.card_num = h.card_num
WHERE o.passport_num IS NOT NULL
