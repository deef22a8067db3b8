SELECT venue, traded_at::DATE AS date, count(DISTINCT trade_id) AS trades,
    count(*) - count(DISTINCT trade_id) AS copies,
    count(DISTINCT trade_id) FILTER (trade_id NOT IN (SELECT trade_id FROM {{valid_trades}})) AS invalid_trades,
    count(DISTINCT trade_id) FILTER (received_at > traded_at + INTERVAL 1 HOUR) AS late_trades,
    max(epoch_us(received_at) - epoch_us(traded_at)) / 1e6 AS longest_delay_seconds
FROM trade_ticks
GROUP BY venue, traded_at::DATE
