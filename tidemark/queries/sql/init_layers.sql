SELECT * FROM (VALUES
    ('RAW', 'raw_prices', 'table', 13, (SELECT count(*) FROM raw_prices)),
    ('RAW', 'raw_sentiment', 'table', 6, (SELECT count(*) FROM raw_sentiment)),
    ('STAGED', 'stg_prices', 'table', 12, 0),
    ('STAGED', 'stg_sentiment', 'table', 5, 0),
    ('CURATED', 'dim_asset', 'table', 6, 0),
    ('CURATED', 'fact_market_daily', 'table', 13, 0),
    ('CURATED', 'mart_volatility', 'view', 11, 0)
) AS objects(layer, table_name, kind, column_count, row_count)
