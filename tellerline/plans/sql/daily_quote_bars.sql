SELECT ticker, quote_day, first(price ORDER BY time_stamp, id) AS open_price, max(price) AS high_price,
       min(price) AS low_price, last(price ORDER BY time_stamp, id) AS close_price, count(*) AS quotes,
       coalesce(sum(traded), 0) AS total_volume, sum(price * traded) / sum(traded) AS weighted_price
FROM (SELECT *, CASE WHEN isfinite(volume) AND volume > 0 THEN volume END AS traded FROM priced_quotes)
GROUP BY ticker, quote_day
