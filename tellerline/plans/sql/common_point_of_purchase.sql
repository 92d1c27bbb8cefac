WITH victims AS (
    SELECT card_num, min(time_stamp) AS onset
    FROM card_transactions JOIN fraud_labels ON card_transaction_id = id
    WHERE is_fraud AND card_num IS NOT NULL AND time_stamp IS NOT NULL GROUP BY card_num
), merchants AS (
    SELECT merchant_account_id,
           count(DISTINCT card_num) FILTER (time_stamp >= onset - INTERVAL 336 HOUR AND time_stamp < onset)
               AS exposed_victims,
           count(DISTINCT card_num) AS cards_seen
    FROM card_transactions LEFT JOIN victims USING (card_num)
    WHERE status = 1 AND merchant_account_id IS NOT NULL AND time_stamp IS NOT NULL GROUP BY merchant_account_id
)
SELECT *,
       exposed_victims / cards_seen
           / ((SELECT count(*) FROM victims) / (SELECT count(DISTINCT card_num) FROM card_transactions)) AS lift,
       rank() OVER (ORDER BY exposed_victims / cards_seen DESC) AS suspect_rank
FROM merchants WHERE exposed_victims >= 3
