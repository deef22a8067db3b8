SELECT * EXCLUDE (volatility_7d, volatility_30d, max_drawdown_30d, volatility_regime) FROM {{compute_features}}
