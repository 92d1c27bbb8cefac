WITH closes AS (
    SELECT ticker, quote_day, last(price ORDER BY time_stamp, id) AS close_price FROM priced_quotes GROUP BY ALL
), changes AS (
    SELECT *, 100 * (close_price / lag(close_price) OVER (PARTITION BY ticker ORDER BY quote_day) - 1) AS percent_change
    FROM closes
)
SELECT *, stddev_samp(percent_change) OVER (by_day ROWS 19 PRECEDING) AS volatility,
       1 - close_price / max(close_price) OVER by_day AS drawdown
FROM changes WINDOW by_day AS (PARTITION BY ticker ORDER BY quote_day)
