WITH scored AS (
    SELECT is_fraud, transfer_value, velocity,
           if(coalesce(t.cvc1, 0) = 0 AND coalesce(t.cvc2, 0) = 0, 0.2, 0)::DOUBLE
               + transfer_value::DOUBLE / (balance - coalesce(credit_limit, 0))::DOUBLE
               + if(location_code = 'US', 0, 0.6)::DOUBLE AS base
    FROM card_transactions t
    JOIN velocities v ON v.id = t.id
    JOIN fraud_labels ON card_transaction_id = t.id
    JOIN cards c ON c.card_num = t.card_num
    JOIN accounts a ON a.id = c.accounts_id
    WHERE transfer_value IS NOT NULL AND balance > coalesce(credit_limit, 0)
), tried AS (
    SELECT *, base + if(base > velocity_gate::DOUBLE, velocity, 0) > fraud_threshold::DOUBLE AS flagged
    FROM (SELECT velocity_gate, unnest([0.5, 0.75, 1, 1.5, 2]::DECIMAL(3,2)[]) AS fraud_threshold
          FROM (SELECT unnest([0, 0.3, 0.6]::DECIMAL(3,2)[]) AS velocity_gate))
    LEFT JOIN scored ON true
)
SELECT velocity_gate, fraud_threshold, count(*) FILTER (flagged AND is_fraud) AS caught,
       count(*) FILTER (flagged AND NOT is_fraud) AS false_alarms, count(*) FILTER (NOT flagged AND is_fraud) AS missed,
       count(*) FILTER (NOT flagged AND NOT is_fraud) AS cleared,
       coalesce(sum(transfer_value) FILTER (flagged AND is_fraud), 0) AS caught_value
FROM tried GROUP BY ALL
