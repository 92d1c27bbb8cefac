SELECT account_id, flagged_at, count(*) FILTER (status = -2) AS blocked, count(*) FILTER (status = 1) AS leaked,
       coalesce(sum(amount) FILTER (status = 1), 0) AS leaked_amount, min(moved_at) FILTER (status = 1) AS first_leak_at
FROM first_flags
LEFT JOIN movements
    ON payer_account = account_id AND moved_at > flagged_at AND moved_at <= flagged_at + INTERVAL 24 HOUR
GROUP BY account_id, flagged_at
