SELECT symbol, asset_id, date, close, volatility_30d FROM {{mart_volatility}} WHERE symbol IS NOT NULL
