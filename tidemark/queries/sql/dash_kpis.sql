SELECT min(symbol) AS top_symbol, first(return_1d ORDER BY symbol) AS top_return_1d,
    avg(volatility_30d) AS avg_volatility_30d, avg(fear_greed) AS avg_fear_greed,
    count(*) FILTER (volatility_regime = 'EXTREME') AS extreme_count
FROM {{dash_latest}}
HAVING count(*) > 0
