FROM (
    SELECT 'fact_market_daily' AS source_model, asset_id, date FROM {{fact_market_daily}}
    UNION ALL SELECT 'stg_market_sentiment', NULL, date FROM {{stage_sentiment}}
)
WHERE date > DATE '2025-03-31'
