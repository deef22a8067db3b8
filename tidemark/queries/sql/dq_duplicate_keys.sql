SELECT table_name, asset_id, date, count(*) AS row_count
FROM (
    SELECT 'raw_prices' AS table_name, asset_id, date FROM raw_prices
    UNION ALL SELECT 'raw_sentiment', NULL, date FROM raw_sentiment
)
GROUP BY ALL
HAVING count(*) > 1
