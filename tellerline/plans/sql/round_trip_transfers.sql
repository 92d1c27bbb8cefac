WITH legs AS (
    SELECT id, origin_account AS a, destination_account AS b, transfer_value, time_stamp AS sent_at
    FROM large_transfers WHERE origin_account <> destination_account
)
SELECT f.id AS first_id, NULL::BIGINT AS middle_id, l.id AS last_id, f.a AS account_id, f.transfer_value AS sent_value,
       l.transfer_value AS returned_value
FROM legs f JOIN legs l ON l.a = f.b AND l.b = f.a AND l.sent_at > f.sent_at
WHERE l.sent_at <= f.sent_at + INTERVAL 168 HOUR
UNION ALL
SELECT f.id, m.id, l.id, f.a, f.transfer_value, l.transfer_value
FROM legs f
JOIN legs m ON m.a = f.b AND m.sent_at > f.sent_at
JOIN legs l ON l.a = m.b AND l.b = f.a AND l.sent_at > m.sent_at
WHERE l.sent_at <= f.sent_at + INTERVAL 168 HOUR
