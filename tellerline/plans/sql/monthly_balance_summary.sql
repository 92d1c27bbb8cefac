WITH days AS (
    SELECT month_start, unnest(generate_series(month_start, last_day(month_start), INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT DISTINCT date_trunc('month', posted_at)::DATE AS month_start FROM postings WHERE posted_at IS NOT NULL)
), daily AS (
    SELECT id, month_start, day,
           count(*) FILTER (posted_at::DATE = day) AS entries,
           coalesce(sum(amount) FILTER (posted_at::DATE = day), 0) AS net,
           balance - coalesce(sum(amount) FILTER (posted_at::DATE > day), 0) AS at_close
    FROM accounts JOIN days ON balance IS NOT NULL LEFT JOIN postings ON entity = 'account' AND entity_id = id
    GROUP BY id, balance, month_start, day
)
SELECT id AS account_id, month_start, sum(entries)::BIGINT AS postings, sum(net) AS net_change,
       last(at_close ORDER BY day) AS closing_balance, min(at_close) AS lowest_balance, avg(at_close) AS average_balance
FROM daily GROUP BY id, month_start
