SELECT asset_id, min(date) AS start_date, max(date) AS end_date, volatility_regime, count(*) AS row_count,
    max(volatility_30d) AS peak_volatility_30d,
    lead(volatility_regime) OVER (PARTITION BY asset_id ORDER BY min(date)) AS next_regime
FROM (
    SELECT *, row_number() OVER (PARTITION BY asset_id ORDER BY date)
        - row_number() OVER (PARTITION BY asset_id, volatility_regime ORDER BY date) AS island
    FROM {{compute_features}}
    WHERE volatility_regime IS NOT NULL
)
GROUP BY asset_id, volatility_regime, island
