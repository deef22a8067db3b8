SELECT table_name, nullif(asset_id, '') AS asset_id, nullif(symbol, '') AS symbol, nullif(name, '') AS name, date,
    open, high, low, close, volume, market_cap, value, nullif(classification, '') AS classification,
    _ingested_at, nullif(_source, '') AS _source, nullif(_batch_id, '') AS _batch_id
FROM (
    SELECT 'raw_prices' AS table_name, * FROM {{finite_prices}}
    UNION ALL BY NAME
    SELECT 'raw_sentiment' AS table_name, * FROM raw_sentiment
)
