SELECT d.id AS payment_id, d.status, d.transfer_value, first(r.id ORDER BY r.time_stamp, r.id) AS retry_id,
       min(epoch_us(r.time_stamp) - epoch_us(d.time_stamp)) / 1e6 AS wait_seconds
FROM card_transactions d
LEFT JOIN card_transactions r
    ON r.status = 1 AND r.card_num = d.card_num AND r.merchant_account_id = d.merchant_account_id
    AND r.transfer_value = d.transfer_value AND r.time_stamp > d.time_stamp
    AND r.time_stamp <= d.time_stamp + INTERVAL 24 HOUR
WHERE d.status IN (-1, -4) AND d.card_num IS NOT NULL AND d.merchant_account_id IS NOT NULL
    AND d.transfer_value IS NOT NULL AND d.time_stamp IS NOT NULL
GROUP BY d.id, d.status, d.transfer_value
