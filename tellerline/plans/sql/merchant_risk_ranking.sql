SELECT merchant_account_id, count(*) AS attempts, count(*) FILTER (status = -8) AS flagged,
       count(*) FILTER (status = -4) AS bad_codes, count(*) FILTER (status = -7) AS unknown_cards,
       count(*) FILTER (status IN (-8, -4, -7)) / count(*) AS risk_rate,
       rank() OVER (ORDER BY risk_rate DESC) AS risk_rank,
       coalesce(sum(transfer_value) FILTER (status = -8), 0) AS flagged_value
FROM card_transactions WHERE merchant_account_id IS NOT NULL
GROUP BY merchant_account_id HAVING count(*) >= 20
