WITH moves AS (
    SELECT quote_day, ticker, last(price ORDER BY time_stamp, id) / first(price ORDER BY time_stamp, id) AS price_ratio
    FROM priced_quotes GROUP BY ALL
)
SELECT quote_day, 'up' AS direction,
       row_number() OVER (PARTITION BY quote_day ORDER BY price_ratio DESC, ticker) AS place, ticker, price_ratio
FROM moves WHERE price_ratio > 1 QUALIFY place <= 5
UNION ALL
SELECT quote_day, 'down', row_number() OVER (PARTITION BY quote_day ORDER BY price_ratio, ticker) AS place,
       ticker, price_ratio
FROM moves WHERE price_ratio < 1 QUALIFY place <= 5
