, hits AS (
    SELECT DISTINCT t.transaction_date AS event_dt, o.passport_num AS passport, o.fio, o.phone,
           'invalid_contract' AS event_type, DATE '2024-10-31' AS report_dt
    FROM fact t JOIN owners o ON o.card_num = t.card_num
    JOIN dim_accounts a ON a.client = o.client_id
    WHERE o.passport_num IS NOT NULL AND t.transaction_date IS NOT NULL
      AND (a.valid_to < t.transaction_date::DATE OR a.valid_to IS NULL)
)
SELECT * FROM hits
