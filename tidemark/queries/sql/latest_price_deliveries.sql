-- The latest delivery per exact id and date, valid or not.
SELECT asset_id, symbol, name, date, open, high, low, close, volume, market_cap, _batch_id
FROM {{finite_prices}}
QUALIFY row_number() OVER (
    PARTITION BY asset_id, date
    ORDER BY _ingested_at DESC NULLS LAST, _batch_id DESC NULLS LAST, close DESC NULLS LAST, volume DESC NULLS LAST,
        market_cap DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST,
        symbol DESC NULLS LAST, name DESC NULLS LAST
) = 1
