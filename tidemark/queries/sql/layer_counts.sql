SELECT *, if(row_count > 0, 'OK', 'EMPTY') AS status
FROM (
    SELECT 'RAW' AS layer, 'raw_prices' AS table_name, count(*) AS row_count FROM raw_prices
    UNION ALL SELECT 'RAW', 'raw_sentiment', count(*) FROM raw_sentiment
    UNION ALL SELECT 'STAGED', 'stg_prices', count(*) FROM {{stage_prices}}
    UNION ALL SELECT 'STAGED', 'stg_sentiment', count(*) FROM {{stage_sentiment}}
    UNION ALL SELECT 'CURATED', 'dim_asset', count(*) FROM {{dim_asset}}
    UNION ALL SELECT 'CURATED', 'fact_market_daily', count(*) FROM {{fact_market_daily}}
    UNION ALL SELECT 'CURATED', 'mart_volatility', count(*) FROM {{mart_volatility}}
)
