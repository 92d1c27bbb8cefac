WITH days AS (
    SELECT merchant_account_id, time_stamp::DATE AS sale_day,
           count(*) FILTER (status = 1 AND transfer_value > 0) AS sale_count,
           coalesce(sum(transfer_value) FILTER (status = 1 AND transfer_value > 0), 0) AS gross,
           count(*) FILTER (status = 1 AND transfer_value < 0) AS refund_count,
           coalesce(-sum(transfer_value) FILTER (status = 1 AND transfer_value < 0), 0) AS refunded,
           gross - refunded AS net, count(*) FILTER (status < 0) AS declines
    FROM card_transactions WHERE merchant_account_id IS NOT NULL AND time_stamp IS NOT NULL
    GROUP BY merchant_account_id, sale_day
)
SELECT *, sum(net) OVER (PARTITION BY merchant_account_id, last_day(sale_day) ORDER BY sale_day) AS month_to_date,
       merchant_account_id IN (SELECT id FROM accounts WHERE active) AS payable
FROM days
