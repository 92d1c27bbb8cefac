WITH originals AS (
    SELECT 'transfer' AS kind, id AS movement_id,
           min(id) OVER (PARTITION BY origin_account, destination_account, memo, transfer_value, time_stamp, status)
               AS original_id
    FROM transfers
    UNION ALL
    SELECT 'card', id, min(id) OVER (PARTITION BY card_num, merchant_account_id, memo, transfer_value, pin, cvc1, cvc2,
                                                  location_code, time_stamp, status)
    FROM card_transactions
    UNION ALL
    SELECT 'loan', id, min(id) OVER (PARTITION BY loan_id, account_id, amount, date_time, status) FROM loan_payments
)
SELECT kind, movement_id, original_id, payer_account, amount
FROM movements JOIN originals USING (kind, movement_id)
WHERE status = 1 AND moved_at IS NOT NULL AND movement_id <> original_id
