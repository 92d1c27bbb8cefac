SELECT kind, movement_id, payer_account, users_id AS payer_user, payee_account, card_num, loan_id, amount, moved_at,
       status
FROM movements LEFT JOIN accounts ON id = payer_account
