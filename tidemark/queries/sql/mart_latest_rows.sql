SELECT (row_number() OVER (ORDER BY date DESC, asset_id))::INT AS position,
    asset_id, symbol, date, close, return_1d, volatility_30d, volatility_regime
FROM {{mart_volatility}}
WHERE volatility_regime IS NOT NULL
QUALIFY position <= 5
