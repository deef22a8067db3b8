-- The valid price deliveries, normalised, with their standing among those for the same asset and day.
SELECT *, row_number() OVER (
    PARTITION BY asset_id, date
    ORDER BY _ingested_at DESC NULLS LAST, _batch_id DESC NULLS LAST, close DESC, volume DESC NULLS LAST,
        market_cap DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST,
        symbol DESC NULLS LAST, name DESC NULLS LAST
) AS standing
FROM (
    SELECT * REPLACE (
        lower(trim(asset_id, ' ')) AS asset_id, upper(trim(symbol, ' ')) AS symbol, trim(name, ' ') AS name
    )
    FROM {{finite_prices}}
    WHERE asset_id IS NOT NULL AND date IS NOT NULL AND close > 0
)
