SELECT asset_id, symbol, name, date, open, high, low, close, volume, market_cap, _batch_id
FROM {{valid_prices}}
WHERE standing = 1
