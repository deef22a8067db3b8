WITH old_rows AS (FROM raw_sentiment WHERE (_ingested_at >= TIMESTAMP '2025-03-21') IS NOT TRUE),
    old_sentiment AS (WITH raw_sentiment AS (FROM old_rows) FROM {{stage_sentiment}}),
    touched AS (
        SELECT DISTINCT asset_id, date, true AS is_touched
        FROM {{valid_prices}}
        WHERE _ingested_at >= TIMESTAMP '2025-03-21'
    )
SELECT features.*
FROM {{compute_features}} AS features
LEFT JOIN touched USING (asset_id, date)
LEFT JOIN old_sentiment USING (date)
QUALIFY bool_or(is_touched) OVER (PARTITION BY asset_id ORDER BY date ROWS 30 PRECEDING)
    OR fear_greed IS DISTINCT FROM old_sentiment.fear_greed_value
