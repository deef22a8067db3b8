WITH known_prices AS (SELECT * FROM raw_prices WHERE _ingested_at <= TIMESTAMP '2025-02-15'),
    known_sentiment AS (SELECT * FROM raw_sentiment WHERE _ingested_at <= TIMESTAMP '2025-02-15')
SELECT * FROM (
    WITH raw_prices AS (FROM known_prices), raw_sentiment AS (FROM known_sentiment)
    SELECT * FROM {{mart_volatility}}
)
