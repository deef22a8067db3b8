WITH all_prices AS (FROM raw_prices UNION ALL BY NAME FROM {{backfill_prices}}),
    all_sentiment AS (FROM raw_sentiment UNION ALL BY NAME FROM {{sentiment_entries}} WHERE job_name = 'manual')
SELECT * FROM (
    WITH raw_prices AS (FROM all_prices), raw_sentiment AS (FROM all_sentiment),
        prices AS {{latest_price_deliveries}}, sentiment AS {{latest_sentiment_deliveries}}
    SELECT * FROM {{wide_fact}}
)
