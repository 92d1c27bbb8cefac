WITH seen AS (
    SELECT a.*,
           (SELECT max(moved_at) FROM movements
            WHERE status = 1 AND moved_at < '2025-04-01' AND a.id IN (payer_account, payee_account)) AS last_activity_at
    FROM accounts a
)
SELECT id AS account_id, users_id, balance, last_activity_at,
       EXISTS (FROM seen o WHERE o.users_id = s.users_id AND o.id <> s.id AND o.last_activity_at >= '2025-03-02')
           AS owner_busy_elsewhere
FROM seen s
WHERE active AND (last_activity_at IS NULL OR last_activity_at < '2025-03-02')
