SELECT date, count(*) AS assets, count(*) FILTER (moves.return_1d > 0) AS advancing,
    count(*) FILTER (moves.return_1d < 0) AS declining, count(*) FILTER (max_drawdown_30d = 0) AS at_peak,
    avg((volatility_30d >= 0.05)::INT) AS stressed_share, fear_greed
FROM {{compute_features}} JOIN {{one_day_returns}} AS moves USING (asset_id, date)
GROUP BY date, fear_greed
