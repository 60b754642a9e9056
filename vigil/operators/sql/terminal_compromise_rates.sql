, ordered AS (
    SELECT transaction_date, card_num, oper_result, amount_value,
           lag(oper_result) OVER w AS p_result, lag(amount_value) OVER w AS p_amount,
           lag(transaction_date) OVER w AS p_date
    FROM fact_amounts WHERE card_num IS NOT NULL
    WINDOW w AS (PARTITION BY card_num ORDER BY transaction_date NULLS LAST, transaction_id)
),
attacks AS (
    SELECT card_num, min(transaction_date)::DATE AS attacked FROM ordered
    WHERE oper_result = 'SUCCESS' AND p_result = 'FAILURE' AND p_amount > amount_value
      AND transaction_date <= p_date + INTERVAL 20 MINUTE
    GROUP BY card_num
),
pairs AS (
    SELECT DISTINCT terminal, card_num FROM fact
    WHERE terminal IS NOT NULL AND card_num IS NOT NULL AND transaction_date IS NOT NULL
),
judged AS (
    SELECT p.terminal, EXISTS (
        SELECT 1 FROM fact f JOIN attacks a ON a.card_num = f.card_num
        WHERE f.terminal = p.terminal AND f.card_num = p.card_num
          AND f.transaction_date::DATE < a.attacked) AS attacked_later
    FROM pairs p
)
SELECT terminal, count(*) AS cards, count(*) FILTER (WHERE attacked_later) AS attacked_later,
       count(*) FILTER (WHERE attacked_later) / count(*) AS share
FROM judged GROUP BY terminal
