WITH guesses AS (
    SELECT *, time_stamp > lag(time_stamp) OVER (PARTITION BY card_num ORDER BY time_stamp) + INTERVAL 10 MINUTE
              AS opens
    FROM card_transactions WHERE status = -4 AND card_num IS NOT NULL AND time_stamp IS NOT NULL
), bursts AS (
    SELECT card_num, min(time_stamp) AS started_at, max(time_stamp) AS ended_at, count(*) AS attempts,
           count(DISTINCT merchant_account_id) AS merchants, count(DISTINCT [pin, cvc1, cvc2]) AS codes_tried
    FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY card_num ORDER BY time_stamp) AS burst FROM guesses)
    GROUP BY card_num, burst HAVING count(*) >= 3
)
SELECT *, EXISTS (FROM card_transactions t WHERE t.card_num = b.card_num AND status = 1
                  AND time_stamp > started_at AND time_stamp <= ended_at + INTERVAL 1 HOUR) AS broke_in
FROM bursts b
