SELECT card_num,
       coalesce(sum(transfer_value) FILTER (time_stamp > DATE '2025-04-01' - 3), 0) AS recent_spend,
       coalesce(sum(transfer_value) FILTER (time_stamp BETWEEN DATE '2025-04-01' - 33 AND DATE '2025-04-01' - 3), 0)
           AS history_spend,
       CASE WHEN recent_spend < 10 THEN 0 WHEN history_spend < 100 THEN 0.5
            ELSE 10 * recent_spend::DOUBLE / history_spend::DOUBLE - 1 END AS velocity
FROM cards LEFT JOIN card_transactions USING (card_num)
GROUP BY card_num
