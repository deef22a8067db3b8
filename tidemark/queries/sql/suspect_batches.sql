WITH offers AS (
    SELECT asset_id, date, _batch_id, arg_max(close, standing) AS close, max(standing) AS age
    FROM {{valid_prices}}
    GROUP BY ALL
), restated AS (
    SELECT _batch_id, close / first(close) OVER oldest_first AS ratio
    FROM offers
    WINDOW oldest_first AS (PARTITION BY asset_id, date ORDER BY age DESC)
    QUALIFY row_number() OVER oldest_first > 1
)
SELECT _batch_id, count(*) AS restated_days, geomean(ratio) AS mean_ratio,
    greatest(count(*) FILTER (ratio > 1.02), count(*) FILTER (ratio < 0.98)) / count(*) AS shifted_share,
    restated_days >= 10 AND shifted_share >= 0.8 AS suspect
FROM restated
GROUP BY _batch_id
