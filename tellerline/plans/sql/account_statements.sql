SELECT id AS account_id, row_number() OVER lines AS line_no, kind, movement_id, leg, posted_at, amount,
       balance - coalesce(sum(amount) OVER (lines ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 0) AS balance_after
FROM postings JOIN accounts ON entity = 'account' AND entity_id = id
WINDOW lines AS (PARTITION BY id ORDER BY posted_at NULLS FIRST, kind, movement_id, leg DESC)
