WITH first_prices AS (FROM raw_prices WHERE coalesce(_ingested_at < TIMESTAMP '2025-03-01', true)),
    first_sentiment AS (FROM raw_sentiment WHERE coalesce(_ingested_at < TIMESTAMP '2025-03-01', true))
SELECT run, unnest(['files', 'sql']) AS reader, * EXCLUDE (run)
FROM (
    SELECT 1 AS run, * FROM (
        WITH raw_prices AS (FROM first_prices), raw_sentiment AS (FROM first_sentiment)
        SELECT * FROM {{control_totals}}
    )
    UNION ALL SELECT 2, * FROM {{control_totals}}
)
