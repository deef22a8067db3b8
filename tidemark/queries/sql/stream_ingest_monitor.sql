SELECT window_start, window_start + INTERVAL 2 HOURS AS window_end, count(*) AS row_count,
    count(*) FILTER (asset_id IS NULL OR date IS NULL OR close IS NULL) AS null_rows,
    count(*) FILTER (close <= 0) AS non_positive_rows, null_rows = 0 AS passed
FROM (SELECT *, date_trunc('hour', _ingested_at) - to_hours(unnest([0, 1])) AS window_start FROM raw_prices)
WHERE _ingested_at IS NOT NULL
GROUP BY window_start
