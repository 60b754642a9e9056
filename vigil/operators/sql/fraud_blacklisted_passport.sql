, hits AS (
    SELECT DISTINCT t.transaction_date AS event_dt, o.passport_num AS passport, o.fio, o.phone,
           'blacklisted_passport' AS event_type, DATE '2024-10-31' AS report_dt
    FROM fact t JOIN owners o ON o.card_num = t.card_num
    WHERE o.passport_num IS NOT NULL
      AND EXISTS (SELECT 1 FROM bl_fact b
                  WHERE b.passport = o.passport_num AND b.date <= t.transaction_date::DATE)
)
SELECT * FROM hits
