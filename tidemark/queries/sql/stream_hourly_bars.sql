SELECT asset_id, hour_start, first(price ORDER BY traded_at, trade_id) FILTER (on_time) AS open,
    max(price) FILTER (on_time) AS high, min(price) FILTER (on_time) AS low,
    last(price ORDER BY traded_at, trade_id) FILTER (on_time) AS close, sum(amount) FILTER (on_time) AS volume,
    count(*) FILTER (on_time) AS trades, count(*) FILTER (NOT on_time) AS late_trades
FROM (SELECT *, received_at <= traded_at + INTERVAL 1 HOUR AS on_time FROM {{valid_trades}})
GROUP BY asset_id, hour_start
