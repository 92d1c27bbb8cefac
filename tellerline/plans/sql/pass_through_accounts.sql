WITH receipts AS (
    SELECT *, (SELECT sum(transfer_value) FROM transfers s
               WHERE s.status = 1 AND s.transfer_value > 0 AND s.origin_account <> s.destination_account
                   AND s.origin_account = r.destination_account AND s.time_stamp > r.time_stamp
                   AND s.time_stamp <= r.time_stamp + INTERVAL 24 HOUR) AS sent
    FROM large_transfers r WHERE origin_account <> destination_account
)
SELECT destination_account AS account_id, count(*) AS large_receipts, count(*) FILTER (passed) AS passed_on,
       sum(transfer_value) FILTER (passed) AS passed_value, min(time_stamp) FILTER (passed) AS first_passed_at
FROM (SELECT *, sent BETWEEN transfer_value::DECIMAL(28,2) * 0.8 AND transfer_value AS passed FROM receipts)
GROUP BY destination_account HAVING passed_on > 0
