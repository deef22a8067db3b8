SELECT (row_number() OVER (ORDER BY date DESC, asset_id))::INT AS position,
    asset_id, date, close, return_1d, volatility_30d, volatility_regime
FROM {{compute_features}}
QUALIFY position <= 10
