-- The wide fact over the tables prices and sentiment, which the enclosing statement supplies.
WITH lagged AS (
    SELECT *, lag(close) OVER (PARTITION BY asset_id ORDER BY date NULLS LAST) AS prev FROM prices
), daily AS (
    SELECT asset_id, lagged.date, open, high, low, close, volume, market_cap,
        CASE WHEN prev > 0 THEN (close - prev) / prev END AS return_1d,
        CASE WHEN prev > 0 AND close > 0 THEN ln(close / prev) END AS log_return_1d,
        CASE WHEN close > 0 THEN (high - low) / close END AS high_low_range,
        sentiment.fear_greed_value AS fear_greed
    FROM lagged LEFT JOIN sentiment ON lagged.date = sentiment.date
), rolling AS (
    SELECT *,
        stddev_samp(log_return_1d) OVER last_7 AS volatility_7d,
        stddev_samp(log_return_1d) OVER last_30 AS volatility_30d,
        (close - max(close) OVER last_30) / nullif(max(close) OVER last_30, 0) AS max_drawdown_30d
    FROM daily
    WINDOW last_7 AS (PARTITION BY asset_id ORDER BY date NULLS LAST ROWS 6 PRECEDING),
        last_30 AS (PARTITION BY asset_id ORDER BY date NULLS LAST ROWS 29 PRECEDING)
)
SELECT *, CASE
    WHEN volatility_30d < 0.02 THEN 'LOW'
    WHEN volatility_30d < 0.05 THEN 'NORMAL'
    WHEN volatility_30d < 0.08 THEN 'HIGH'
    WHEN volatility_30d >= 0.08 THEN 'EXTREME'
END AS volatility_regime
FROM rolling
