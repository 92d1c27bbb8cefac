SELECT card_num, exp_date, exp_date < '2025-04-01' AS expired, count(*) AS attempts,
       count(*) FILTER (status = -3) AS expired_declines,
       coalesce(sum(transfer_value) FILTER (status = 1), 0) AS spend, email
FROM cards
JOIN card_transactions USING (card_num)
JOIN accounts a ON a.id = accounts_id AND a.active
LEFT JOIN bank_users u ON u.id = a.users_id
WHERE time_stamp >= DATE '2025-04-01' - 33 AND time_stamp < '2025-04-01' AND exp_date <= DATE '2025-04-01' + 60
GROUP BY card_num, exp_date, email
