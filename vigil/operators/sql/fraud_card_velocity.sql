, counted AS (
    SELECT a.transaction_id, a.transaction_date, a.card_num, count(*) AS ops
    FROM fact a JOIN fact b ON a.card_num = b.card_num
     AND b.transaction_date <= a.transaction_date
     AND b.transaction_date >= a.transaction_date - INTERVAL 20 MINUTE
    GROUP BY a.transaction_id, a.transaction_date, a.card_num
)
SELECT DISTINCT c.transaction_date AS event_dt, o.passport_num AS passport, o.fio, o.phone,
       'card_velocity' AS event_type, DATE '2024-10-31' AS report_dt
FROM counted c JOIN owners o ON o.card_num = c.card_num
WHERE o.passport_num IS NOT NULL AND c.ops > 3
