SELECT asset_id, date, open, high, low, close, volume, market_cap, concat_ws(
    ',', if(open < 0, 'open', NULL), if(high < 0, 'high', NULL), if(low < 0, 'low', NULL),
    if(close <= 0, 'close', NULL), if(volume < 0, 'volume', NULL), if(market_cap < 0, 'market_cap', NULL)
) AS bad_columns
FROM {{latest_price_deliveries}}
WHERE bad_columns <> ''
