WITH closes AS (
    SELECT asset_id, hour_start, last(price ORDER BY traded_at, trade_id) AS close FROM {{valid_trades}} GROUP BY ALL
), moves AS (
    SELECT *, ln(close / lag(close) OVER (PARTITION BY asset_id ORDER BY hour_start)) AS log_return FROM closes
)
SELECT *, stddev_samp(log_return) OVER last_24 AS volatility_24h,
    (close - max(close) OVER last_24) / max(close) OVER last_24 AS drawdown_24h
FROM moves
WINDOW last_24 AS (PARTITION BY asset_id ORDER BY hour_start ROWS 23 PRECEDING)
