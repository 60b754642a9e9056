, pairs AS (
    SELECT b.transaction_date AS event_dt, b.card_num
    FROM located a
    JOIN located b ON a.card_num = b.card_num
     AND a.transaction_date < b.transaction_date
     AND b.transaction_date <= a.transaction_date + INTERVAL 1 HOUR
    WHERE a.terminal_city IS NOT NULL AND b.terminal_city IS NOT NULL
      AND a.terminal_city <> b.terminal_city
)
SELECT p.event_dt, o.passport_num AS passport, o.fio, o.phone,
       'city_hop' AS event_type, DATE '2024-10-31' AS report_dt
FROM pairs p JOIN owners o ON o.card_num = p.card_num
WHERE o.passport_num IS NOT NULL
