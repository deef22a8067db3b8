WITH old_prices AS (FROM raw_prices WHERE (_ingested_at >= TIMESTAMP '2025-03-01') IS NOT TRUE),
    old_sentiment AS (FROM raw_sentiment WHERE (_ingested_at >= TIMESTAMP '2025-03-01') IS NOT TRUE),
    stored AS (WITH raw_prices AS (FROM old_prices), raw_sentiment AS (FROM old_sentiment) FROM {{fact_market_daily}}),
    versions AS (
        SELECT *, [
            open, high, low, close, volume, market_cap, fear_greed,
            lag(close) OVER (PARTITION BY is_new, asset_id ORDER BY date)
        ] AS inputs
        FROM (SELECT *, false AS is_new FROM stored UNION ALL SELECT *, true FROM {{fact_market_daily}})
    )
SELECT offered.* EXCLUDE (is_new, inputs), CASE
    WHEN earlier.inputs IS NULL THEN 'INSERTED'
    WHEN earlier.inputs IS DISTINCT FROM offered.inputs THEN 'CHANGED'
    ELSE 'SAME'
END AS action
FROM (FROM versions WHERE is_new) AS offered
LEFT JOIN (FROM versions WHERE NOT is_new) AS earlier USING (asset_id, date)
