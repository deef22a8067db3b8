-- Rows and a control sum per published table and month.
SELECT table_name, date_trunc('month', date)::DATE AS month_start, count(*) AS row_count,
    coalesce(sum(value), 0) AS control_sum
FROM (
    SELECT 'stg_prices' AS table_name, date, close AS value FROM {{stage_prices}}
    UNION ALL SELECT 'stg_sentiment', date, fear_greed_value FROM {{stage_sentiment}}
    UNION ALL SELECT 'fact_market_daily', date, abs(log_return_1d) FROM {{fact_market_daily}}
    UNION ALL SELECT 'mart_volatility', date, volatility_30d FROM {{mart_volatility}}
)
GROUP BY ALL
