SELECT id AS payment_id, lag(id) OVER by_card AS previous_id, card_num, lag(country) OVER by_card AS from_country,
       country AS to_country, (epoch_us(time_stamp) - epoch_us(lag(time_stamp) OVER by_card)) / 1e6 AS gap_seconds,
       status = 1 AND lag(status) OVER by_card = 1 AS both_accepted
FROM (SELECT *, upper(trim(location_code, ' ')) AS country FROM card_transactions)
WHERE cvc1 <> 0 AND card_num IS NOT NULL AND time_stamp IS NOT NULL
    AND regexp_full_match(trim(location_code, ' '), '[A-Za-z]{2}')
WINDOW by_card AS (PARTITION BY card_num ORDER BY time_stamp, id)
QUALIFY from_country <> to_country AND gap_seconds <= 7200
