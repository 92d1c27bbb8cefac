SELECT l.id AS loan_id, -l.balance AS owed, count(*) FILTER (status = 1) AS accepted,
       coalesce(sum(amount) FILTER (status = 1), 0) AS paid, count(*) FILTER (status < 0) AS declined,
       count(*) FILTER (status = -6) AS too_large, max(date_time) FILTER (status = 1) AS last_paid_at,
       coalesce(sum(amount) FILTER (status = 1 AND a.users_id <> l.users_id), 0) AS paid_by_others,
       CASE WHEN paid + owed > 0 THEN paid::DOUBLE / (paid + owed)::DOUBLE END AS repaid_share
FROM loans l LEFT JOIN loan_payments p ON p.loan_id = l.id LEFT JOIN accounts a ON a.id = p.account_id
GROUP BY l.id, l.balance
