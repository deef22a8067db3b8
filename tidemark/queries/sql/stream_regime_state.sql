SELECT asset_id, date, close, return_1d, volatility_7d, volatility_30d, max_drawdown_30d, volatility_regime,
    lag(volatility_regime) OVER (PARTITION BY asset_id ORDER BY date) AS previous_regime
FROM {{compute_features}}
QUALIFY date = max(date) OVER (PARTITION BY asset_id)
