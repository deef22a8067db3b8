WITH all_prices AS (FROM raw_prices UNION ALL BY NAME FROM {{ingest_prices}}),
    all_sentiment AS (FROM raw_sentiment UNION ALL BY NAME FROM {{sentiment_entries}} WHERE job_name = 'daily')
SELECT * FROM (
    WITH raw_prices AS (FROM all_prices), raw_sentiment AS (FROM all_sentiment)
    SELECT * FROM {{mart_volatility}}
)
