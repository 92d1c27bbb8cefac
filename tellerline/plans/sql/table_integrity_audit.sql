WITH uses (link_name, named, found, status) AS (
    SELECT 'accounts.users_id', users_id, users_id IN (SELECT id FROM bank_users), NULL FROM accounts
    UNION ALL
    SELECT 'loans.users_id', users_id, users_id IN (SELECT id FROM bank_users), NULL FROM loans
    UNION ALL
    SELECT 'cards.accounts_id', accounts_id, accounts_id IN (SELECT id FROM accounts), NULL FROM cards
    UNION ALL
    SELECT 'transfers.origin_account', origin_account, origin_account IN (SELECT id FROM accounts), status
    FROM transfers
    UNION ALL
    SELECT 'transfers.destination_account', destination_account,
           destination_account IN (SELECT id FROM accounts), status
    FROM transfers
    UNION ALL
    SELECT 'card_transactions.merchant_account_id', merchant_account_id,
           merchant_account_id IN (SELECT id FROM accounts), status
    FROM card_transactions
    UNION ALL
    SELECT 'card_transactions.card_num', card_num, card_num IN (SELECT card_num FROM cards), status
    FROM card_transactions
    UNION ALL
    SELECT 'loan_payments.account_id', account_id, account_id IN (SELECT id FROM accounts), status FROM loan_payments
    UNION ALL
    SELECT 'loan_payments.loan_id', loan_id, loan_id IN (SELECT id FROM loans), status FROM loan_payments
)
SELECT link_name, count(*) AS row_count, count(*) FILTER (named IS NULL) AS null_rows,
       count(named) FILTER (NOT found) AS dangling_rows, count(DISTINCT named) FILTER (NOT found) AS dangling_ids,
       if(count(status) > 0, count(*) FILTER (status = 1 AND found IS NOT TRUE), NULL) AS accepted_broken
FROM uses GROUP BY link_name
