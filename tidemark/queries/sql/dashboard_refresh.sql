WITH mart AS {{mart_volatility}}
SELECT row_number() OVER (ORDER BY date DESC, symbol, asset_id) AS position, date, symbol, asset_id, close, return_1d,
    volatility_7d, volatility_30d, max_drawdown_30d, volatility_regime, fear_greed
FROM mart
WHERE symbol IN (SELECT DISTINCT symbol FROM mart WHERE symbol IS NOT NULL ORDER BY symbol LIMIT 3)
