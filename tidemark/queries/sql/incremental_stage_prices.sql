SELECT asset_id, symbol, name, date, open, high, low, close, volume, market_cap, _batch_id,
    first(load_name) OVER (PARTITION BY asset_id, date ORDER BY standing DESC) AS first_load, load_name AS last_load
FROM (SELECT *, coalesce(strftime(_ingested_at, '%Y-%m'), 'none') AS load_name FROM {{valid_prices}})
QUALIFY standing = 1
