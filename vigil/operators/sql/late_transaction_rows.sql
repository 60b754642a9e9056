, dated AS (
    SELECT try_strptime(regexp_extract(file_name, '(\d{8})\.[^.]*$', 1), '%d%m%Y')::DATE AS file_date,
           transaction_date
    FROM card_transactions WHERE transaction_date IS NOT NULL
)
SELECT file_date, (file_date - transaction_date::DATE)::INT AS days_late, count(*) AS rows
FROM dated WHERE file_date - transaction_date::DATE > 0
GROUP BY 1, 2
