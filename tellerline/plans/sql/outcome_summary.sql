WITH recorded AS (
    SELECT kind, status, moved_at::DATE AS record_day, amount FROM movements
    UNION ALL
    SELECT 'quote', status, time_stamp::DATE, NULL FROM stocks
), totals AS (
    SELECT 3 - grouping(kind) - grouping(status) - grouping(record_day) AS detail, kind, status, record_day,
           count(*) AS row_count, sum(amount) AS total_amount
    FROM recorded GROUP BY ROLLUP (kind, status, record_day)
)
SELECT t.*, if(t.detail = 0, 1, t.row_count / p.row_count) AS parent_share
FROM totals t
LEFT JOIN totals p
    ON p.detail = t.detail - 1 AND (p.detail < 1 OR p.kind = t.kind) AND (p.detail < 2 OR p.status = t.status)
