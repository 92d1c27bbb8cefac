SELECT u.id AS users_id,
       (SELECT count(*) FROM accounts WHERE users_id = u.id) AS accounts_held,
       (SELECT count(*) FROM accounts WHERE users_id = u.id AND active IS NOT TRUE) AS inactive_accounts,
       (SELECT coalesce(sum(balance), 0) FROM accounts WHERE users_id = u.id AND balance > 0) AS deposits,
       (SELECT coalesce(-sum(balance), 0) FROM accounts WHERE users_id = u.id AND balance < 0) AS account_debt,
       (SELECT count(*) FROM cards JOIN accounts a ON a.id = accounts_id WHERE a.users_id = u.id) AS cards_held,
       (SELECT count(*) FROM loans WHERE users_id = u.id) AS loans_held,
       (SELECT coalesce(-sum(balance), 0) FROM loans WHERE users_id = u.id AND balance < 0) AS loan_debt,
       (SELECT coalesce(sum(balance), 0) FROM accounts WHERE users_id = u.id)
           + (SELECT coalesce(sum(balance), 0) FROM loans WHERE users_id = u.id) AS net_position
FROM bank_users u
