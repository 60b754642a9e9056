, dated AS (
    SELECT *, try_strptime(regexp_extract(file_name, '(\d{8})\.[^.]*$', 1), '%d%m%Y')::DATE AS file_date
    FROM card_transactions WHERE transaction_id IS NOT NULL
)
SELECT transaction_id, count(*) AS deliveries, count(DISTINCT file_name) AS files,
       min(file_date) AS first_file_date, max(file_date) AS last_file_date,
       count(DISTINCT (transaction_date, amount, card_num, oper_type, oper_result, terminal)) > 1 AS conflicting
FROM dated GROUP BY transaction_id HAVING count(*) > 1
