SELECT a.id AS account_id, balance, if(count(t.id) > 0, false, a.active) AS active, count(t.id) AS flags,
       min(time_stamp) AS first_flag_at, a.active IS TRUE AND count(t.id) > 0 AS newly_frozen
FROM accounts a
LEFT JOIN cards c ON c.accounts_id = a.id
LEFT JOIN card_transactions t ON t.card_num = c.card_num AND t.status = -8
GROUP BY a.id, balance, a.active
