WITH prices AS (
    SELECT DISTINCT asset_id, date, _ingested_at AS price_ingested_at, close
    FROM {{valid_prices}}
    WHERE _ingested_at IS NOT NULL
), sentiment AS (
    SELECT DISTINCT date, _ingested_at AS sentiment_ingested_at, value FROM raw_sentiment WHERE value BETWEEN 0 AND 100
)
SELECT prices.*, sentiment_ingested_at, value AS fear_greed
FROM prices LEFT JOIN sentiment ON prices.date = sentiment.date
    AND sentiment_ingested_at BETWEEN price_ingested_at - INTERVAL 1 HOUR AND price_ingested_at + INTERVAL 1 HOUR
