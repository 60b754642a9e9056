, checks(table_name, rule, column_name, violations) AS (
    SELECT 'account_holders', 'null_key', 'client_id', count(*) FILTER (WHERE client_id IS NULL) FROM account_holders
    UNION ALL SELECT 'account_holders', 'duplicate_key', 'client_id',
        (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM account_holders WHERE client_id IS NOT NULL GROUP BY client_id HAVING count(*) > 1))
    UNION ALL SELECT 'account_holders', 'too_long', 'client_id', count(*) FILTER (WHERE length(client_id) > 50) FROM account_holders
    UNION ALL SELECT 'account_holders', 'too_long', 'last_name', count(*) FILTER (WHERE length(last_name) > 150) FROM account_holders
    UNION ALL SELECT 'account_holders', 'too_long', 'first_name', count(*) FILTER (WHERE length(first_name) > 150) FROM account_holders
    UNION ALL SELECT 'account_holders', 'too_long', 'patronymic', count(*) FILTER (WHERE length(patronymic) > 150) FROM account_holders
    UNION ALL SELECT 'account_holders', 'too_long', 'passport_num', count(*) FILTER (WHERE length(passport_num) > 50) FROM account_holders
    UNION ALL SELECT 'account_holders', 'too_long', 'phone', count(*) FILTER (WHERE length(phone) > 50) FROM account_holders
    UNION ALL SELECT 'bank_cards', 'null_key', 'card_num', count(*) FILTER (WHERE card_num IS NULL) FROM bank_cards
    UNION ALL SELECT 'bank_cards', 'duplicate_key', 'card_num',
        (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM bank_cards WHERE card_num IS NOT NULL GROUP BY card_num HAVING count(*) > 1))
    UNION ALL SELECT 'bank_cards', 'too_long', 'card_num', count(*) FILTER (WHERE length(card_num) > 50) FROM bank_cards
    UNION ALL SELECT 'bank_cards', 'too_long', 'account', count(*) FILTER (WHERE length(account) > 150) FROM bank_cards
    UNION ALL SELECT 'bank_accounts', 'null_key', 'account', count(*) FILTER (WHERE account IS NULL) FROM bank_accounts
    UNION ALL SELECT 'bank_accounts', 'duplicate_key', 'account',
        (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM bank_accounts WHERE account IS NOT NULL GROUP BY account HAVING count(*) > 1))
    UNION ALL SELECT 'bank_accounts', 'too_long', 'account', count(*) FILTER (WHERE length(account) > 150) FROM bank_accounts
    UNION ALL SELECT 'bank_accounts', 'too_long', 'client', count(*) FILTER (WHERE length(client) > 50) FROM bank_accounts
    UNION ALL SELECT 'terminal_snapshots', 'null_key', 'terminal_id', count(*) FILTER (WHERE terminal_id IS NULL) FROM terminal_snapshots
    UNION ALL SELECT 'terminal_snapshots', 'duplicate_key', 'terminal_id',
        (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM terminal_snapshots WHERE terminal_id IS NOT NULL GROUP BY file_name, terminal_id HAVING count(*) > 1))
    UNION ALL SELECT 'terminal_snapshots', 'too_long', 'terminal_id', count(*) FILTER (WHERE length(terminal_id) > 150) FROM terminal_snapshots
    UNION ALL SELECT 'terminal_snapshots', 'too_long', 'terminal_type', count(*) FILTER (WHERE length(terminal_type) > 150) FROM terminal_snapshots
    UNION ALL SELECT 'terminal_snapshots', 'too_long', 'terminal_city', count(*) FILTER (WHERE length(terminal_city) > 150) FROM terminal_snapshots
    UNION ALL SELECT 'terminal_snapshots', 'too_long', 'terminal_address', count(*) FILTER (WHERE length(terminal_address) > 250) FROM terminal_snapshots
    UNION ALL SELECT 'card_transactions', 'null_key', 'transaction_id', count(*) FILTER (WHERE transaction_id IS NULL) FROM card_transactions
    UNION ALL SELECT 'card_transactions', 'too_long', 'transaction_id', count(*) FILTER (WHERE length(transaction_id) > 150) FROM card_transactions
    UNION ALL SELECT 'card_transactions', 'too_long', 'amount', count(*) FILTER (WHERE length(amount) > 50) FROM card_transactions
    UNION ALL SELECT 'card_transactions', 'too_long', 'card_num', count(*) FILTER (WHERE length(card_num) > 50) FROM card_transactions
    UNION ALL SELECT 'card_transactions', 'too_long', 'oper_type', count(*) FILTER (WHERE length(oper_type) > 150) FROM card_transactions
    UNION ALL SELECT 'card_transactions', 'too_long', 'oper_result', count(*) FILTER (WHERE length(oper_result) > 150) FROM card_transactions
    UNION ALL SELECT 'card_transactions', 'too_long', 'terminal', count(*) FILTER (WHERE length(terminal) > 150) FROM card_transactions
    UNION ALL SELECT 'card_transactions', 'bad_amount', 'amount',
        count(*) FILTER (WHERE amount IS NOT NULL AND NOT regexp_full_match(
            regexp_replace(replace(amount, ',', '.'), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?'))
        FROM card_transactions
    UNION ALL SELECT 'passport_blacklist', 'null_key', 'date', count(*) FILTER (WHERE date IS NULL) FROM passport_blacklist
    UNION ALL SELECT 'passport_blacklist', 'null_key', 'passport', count(*) FILTER (WHERE passport IS NULL) FROM passport_blacklist
    UNION ALL SELECT 'passport_blacklist', 'too_long', 'passport', count(*) FILTER (WHERE length(passport) > 50) FROM passport_blacklist
)
SELECT table_name, rule, column_name, violations::BIGINT AS violations FROM checks WHERE violations > 0
