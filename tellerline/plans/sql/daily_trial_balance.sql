SELECT posted_at::DATE AS posting_day,
       CASE WHEN a.id IS NOT NULL THEN 'account' WHEN l.id IS NOT NULL THEN 'loan' ELSE 'suspense' END AS book,
       coalesce(account_type, loan_type) AS book_type, count(*) AS postings,
       coalesce(-sum(amount) FILTER (amount < 0), 0) AS debits,
       coalesce(sum(amount) FILTER (amount > 0), 0) AS credits, sum(amount) AS net
FROM postings
LEFT JOIN accounts a ON entity = 'account' AND entity_id = a.id
LEFT JOIN loans l ON entity = 'loan' AND entity_id = l.id
GROUP BY ALL
