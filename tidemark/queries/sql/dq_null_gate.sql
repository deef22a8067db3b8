SELECT table_name, check_date, window_hours, count(_ingested_at) AS rows_seen,
    count(*) FILTER (lacking) AS null_rows, count(*) FILTER (lacking) = 0 AS passed
FROM (
    SELECT *, unnest([2, 24]) AS window_hours
    FROM (SELECT *, unnest(['raw_prices', 'raw_sentiment']) AS table_name FROM {{check_times}})
)
LEFT JOIN {{raw_loads}}
    ON table_name = loaded_table AND _ingested_at BETWEEN checked_at - to_hours(window_hours) AND checked_at
GROUP BY table_name, check_date, window_hours
