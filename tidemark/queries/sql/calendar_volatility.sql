SELECT asset_id, date, (count(log_return) OVER days_30)::INT AS returns_30d,
    stddev_samp(log_return) OVER days_7 AS volatility_7d,
    stddev_samp(log_return) OVER days_30 AS volatility_30d,
    stddev_samp(log_return) OVER days_30 * sqrt(365) AS annualized_30d
FROM {{one_day_returns}}
WINDOW days_7 AS (PARTITION BY asset_id ORDER BY date RANGE INTERVAL 6 DAYS PRECEDING),
    days_30 AS (PARTITION BY asset_id ORDER BY date RANGE INTERVAL 29 DAYS PRECEDING)
