SELECT symbol, asset_id, date, volatility_regime FROM {{mart_volatility}} WHERE symbol IS NOT NULL
