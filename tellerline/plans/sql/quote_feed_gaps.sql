WITH times AS (
    SELECT DISTINCT ticker, time_stamp FROM stocks WHERE status = 1 AND ticker IS NOT NULL AND time_stamp IS NOT NULL
), gaps AS (
    SELECT ticker, time_stamp AS gap_start, lead(time_stamp) OVER (PARTITION BY ticker ORDER BY time_stamp) AS gap_end,
           (epoch_us(coalesce(gap_end, max(time_stamp) OVER ())) - epoch_us(time_stamp)) / 3.6e9 AS gap_hours
    FROM times
)
SELECT *, (SELECT count(*) FROM stocks s WHERE s.ticker = g.ticker AND status <> 1 AND time_stamp > gap_start
           AND (gap_end IS NULL OR time_stamp < gap_end)) AS rejected_inside
FROM gaps g WHERE gap_hours > 96
