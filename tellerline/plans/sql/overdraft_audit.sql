WITH steps AS (
    SELECT id, posted_at,
           coalesce(sum(sum(amount)) OVER (PARTITION BY id ORDER BY posted_at
                                           ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 0)
               + coalesce(credit_limit, 0) - balance AS shortfall
    FROM postings JOIN accounts ON entity = 'account' AND entity_id = id
    WHERE posted_at IS NOT NULL
    GROUP BY id, balance, credit_limit, posted_at
), below AS (
    SELECT *, (SELECT min(posted_at) FROM steps n WHERE n.id = s.id AND n.posted_at > s.posted_at AND n.shortfall <= 0)
              AS ended_at
    FROM steps s WHERE shortfall > 0
)
SELECT id AS account_id, min(posted_at) AS started_at, ended_at, count(*) AS step_count,
       max(shortfall) AS deepest_shortfall
FROM below GROUP BY id, ended_at
