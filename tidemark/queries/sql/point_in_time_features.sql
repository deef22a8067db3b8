-- RAW is staged once per check date. A check date and an asset together play the part of an asset in the wide fact.
WITH cuts AS (
    SELECT DISTINCT _ingested_at::DATE AS check_date, _ingested_at::DATE + INTERVAL 8 HOUR AS cut FROM raw_prices
), known_prices AS (
    SELECT * EXCLUDE (check_date) REPLACE ({'check_date': check_date, 'id': asset_id} AS asset_id)
    FROM (
        SELECT * FROM cuts JOIN {{valid_prices}} ON _ingested_at <= cut AND date <= check_date
        QUALIFY row_number() OVER (PARTITION BY check_date, asset_id, date ORDER BY standing) = 1
    )
), known_sentiment AS (
    SELECT check_date, date, value AS fear_greed
    FROM cuts JOIN raw_sentiment ON _ingested_at <= cut AND date <= check_date
    WHERE value BETWEEN 0 AND 100
    QUALIFY row_number() OVER (
        PARTITION BY check_date, date ORDER BY _ingested_at DESC, _batch_id DESC NULLS LAST, value DESC
    ) = 1
), latest AS (
    SELECT asset_id.check_date, * EXCLUDE (fear_greed) REPLACE (asset_id.id AS asset_id)
    FROM (
        WITH prices AS (FROM known_prices), sentiment AS {{stage_sentiment}}
        SELECT * FROM {{wide_fact}} QUALIFY date = max(date) OVER (PARTITION BY asset_id)
    )
), final AS (
    SELECT asset_id, date, close AS final_close, volatility_regime AS final_regime FROM {{compute_features}}
)
SELECT check_date, asset_id, date, close, return_1d, fear_greed,
    volatility_7d, volatility_30d, max_drawdown_30d, volatility_regime, final_close, final_regime
FROM latest LEFT JOIN known_sentiment USING (check_date, date) LEFT JOIN final USING (asset_id, date)
