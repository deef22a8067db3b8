SELECT asset_id, symbol, name, date, close, return_1d, fear_greed,
    volatility_7d, volatility_30d, max_drawdown_30d, volatility_regime
FROM {{compute_features}} JOIN {{current_assets}} USING (asset_id)
