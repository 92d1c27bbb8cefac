WITH movements AS (
    SELECT 'transfer' AS kind, id AS movement_id, origin_account AS payer_account, destination_account AS payee_account,
           NULL::BIGINT AS card_num, NULL::BIGINT AS loan_id, transfer_value AS amount, time_stamp AS moved_at, status
    FROM transfers
    UNION ALL
    SELECT 'card', id, accounts_id, merchant_account_id, card_num, NULL, transfer_value, time_stamp, status
    FROM card_transactions LEFT JOIN cards USING (card_num)
    UNION ALL
    SELECT 'loan', id, account_id, NULL, NULL, loan_id, amount, date_time, status
    FROM loan_payments
), postings AS (
    SELECT kind, movement_id, 'debit' AS leg, 'account' AS entity, payer_account AS entity_id, -amount AS amount,
           moved_at AS posted_at
    FROM movements WHERE status = 1 AND amount IS NOT NULL
    UNION ALL
    SELECT kind, movement_id, 'credit', if(kind = 'loan', 'loan', 'account'), if(kind = 'loan', loan_id, payee_account),
           amount, moved_at
    FROM movements WHERE status = 1 AND amount IS NOT NULL
), first_flags AS (
    SELECT accounts_id AS account_id, min(time_stamp) AS flagged_at
    FROM card_transactions JOIN cards USING (card_num)
    WHERE status = -8 AND accounts_id IS NOT NULL AND time_stamp IS NOT NULL
    GROUP BY accounts_id
), spending AS (
    SELECT p.id, p.card_num,
           coalesce(sum(s.transfer_value) FILTER (s.time_stamp > p.time_stamp - INTERVAL 72 HOUR), 0) AS recent,
           coalesce(sum(s.transfer_value) FILTER (s.time_stamp <= p.time_stamp - INTERVAL 72 HOUR), 0) AS history
    FROM card_transactions p
    LEFT JOIN card_transactions s
        ON s.card_num = p.card_num AND s.time_stamp < p.time_stamp AND s.time_stamp >= p.time_stamp - INTERVAL 792 HOUR
    WHERE p.card_num IS NOT NULL AND p.time_stamp IS NOT NULL
    GROUP BY p.id, p.card_num
), velocities AS (
    SELECT *, CASE WHEN recent < 10 THEN 0 WHEN history < 100 THEN 0.5
                   ELSE 10 * recent::DOUBLE / history::DOUBLE - 1 END AS velocity
    FROM spending
), priced_quotes AS (
    SELECT *, time_stamp::DATE AS quote_day
    FROM stocks
    WHERE status = 1 AND ticker IS NOT NULL AND time_stamp IS NOT NULL AND isfinite(price) AND price > 0
), large_transfers AS (
    SELECT * FROM transfers WHERE status = 1 AND transfer_value >= 1000 AND time_stamp IS NOT NULL
)
