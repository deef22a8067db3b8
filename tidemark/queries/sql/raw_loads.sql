-- The stamp of every RAW row, and whether the row lacks a critical value.
SELECT 'raw_prices' AS loaded_table, _ingested_at, asset_id IS NULL OR date IS NULL OR close IS NULL AS lacking
FROM raw_prices
UNION ALL
SELECT 'raw_sentiment', _ingested_at, date IS NULL OR value IS NULL FROM raw_sentiment
