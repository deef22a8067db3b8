SELECT table_name, check_date, max(_ingested_at) AS last_ingested_at,
    if(max(_ingested_at) < checked_at - INTERVAL 48 HOURS, 'STALE', 'FRESH') AS status
FROM (SELECT *, unnest(['raw_prices', 'raw_sentiment']) AS table_name FROM {{check_times}})
LEFT JOIN {{raw_loads}} ON table_name = loaded_table AND _ingested_at <= checked_at
GROUP BY table_name, check_date, checked_at
