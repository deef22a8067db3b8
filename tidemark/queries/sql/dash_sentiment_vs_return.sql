SELECT symbol, asset_id, date, fear_greed, return_1d
FROM {{mart_volatility}}
WHERE symbol IS NOT NULL AND fear_greed IS NOT NULL AND return_1d IS NOT NULL
