SELECT asset_id, date, count(move) AS returns, sqrt(sum(move * move)) AS realized_volatility,
    max(abs(move)) AS max_abs_return, max(pause) / 1e6 AS longest_pause_seconds
FROM (
    SELECT asset_id, date, ln(price / lag(price) OVER in_order) AS move,
        epoch_us(traded_at) - epoch_us(lag(traded_at) OVER in_order) AS pause
    FROM {{valid_trades}}
    WINDOW in_order AS (PARTITION BY asset_id ORDER BY traded_at, trade_id)
)
GROUP BY asset_id, date
