WITH per_day AS (
    SELECT _ingested_at::DATE AS day, count(*) AS loaded
    FROM raw_prices
    WHERE _ingested_at >= TIMESTAMP '2025-03-23 08:00:00'
    GROUP BY day
), gates(check_name, observed, lowest, highest) AS (
    SELECT 'raw_nulls', count(*)::DOUBLE, 0, 0
    FROM raw_prices
    WHERE _ingested_at >= TIMESTAMP '2025-03-30 08:00:00' AND (asset_id IS NULL OR date IS NULL OR close IS NULL)
    UNION ALL
    SELECT 'staged_duplicates', count(*), 0, 0
    FROM (SELECT asset_id, date FROM {{stage_prices}} GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    SELECT 'freshness', epoch(TIMESTAMP '2025-03-31 08:00:00' - max(_ingested_at)) / 3600, NULL, 48 FROM raw_prices
    UNION ALL
    SELECT 'sentiment_coverage', 7 - count(DISTINCT date), 0, 3
    FROM raw_sentiment
    WHERE date BETWEEN DATE '2025-03-25' AND DATE '2025-03-31'
    UNION ALL
    SELECT 'volume_anomaly', max(loaded) FILTER (day = DATE '2025-03-31') / avg(loaded), 0.5, 1.5 FROM per_day
)
SELECT check_name, observed, (observed BETWEEN lowest AND highest) IS NOT FALSE AS passed FROM gates
