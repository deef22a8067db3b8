-- Each trade with a finite positive price and quantity, once.
SELECT DISTINCT *, traded_at::DATE AS date, date_trunc('hour', traded_at) AS hour_start, price * quantity AS amount
FROM trade_ticks
WHERE isfinite(price) AND isfinite(quantity) AND price > 0 AND quantity > 0
