WITH prices AS (SELECT 'raw_prices' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM raw_prices),
    sentiment AS (SELECT 'raw_sentiment' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM raw_sentiment)
SELECT table_name, column_name, row_count, row_count - filled AS null_count,
    column_name IN ('asset_id', 'date', 'close', 'value') AS critical, NOT critical OR null_count = 0 AS passed
FROM (FROM prices UNION ALL BY NAME FROM sentiment)
UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_count))))
