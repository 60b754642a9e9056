SELECT file_name, transaction_id, transaction_date, amount, card_num, oper_type, oper_result,
       terminal,
       CASE WHEN transaction_id IS NULL THEN 'null_id' ELSE 'too_long' END AS reason
FROM card_transactions
WHERE transaction_id IS NULL
   OR length(transaction_id) > 150 OR length(oper_type) > 150 OR length(oper_result) > 150
   OR length(terminal) > 150 OR length(amount) > 50 OR length(card_num) > 50
