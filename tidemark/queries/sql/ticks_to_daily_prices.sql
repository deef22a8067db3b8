SELECT asset_id, date, first(price ORDER BY traded_at, trade_id) AS open, max(price) AS high, min(price) AS low,
    last(price ORDER BY traded_at, trade_id) AS close, sum(amount) AS volume, count(*) AS trades,
    max(received_at) AS _ingested_at, 'trade_feed' AS _source
FROM {{valid_trades}}
GROUP BY asset_id, date
