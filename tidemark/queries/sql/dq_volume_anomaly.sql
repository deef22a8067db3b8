WITH per_day AS (
    SELECT check_date, _ingested_at::DATE AS day, nullif(count(_ingested_at), 0) AS loaded
    FROM {{check_times}} LEFT JOIN raw_prices ON _ingested_at BETWEEN checked_at - INTERVAL 8 DAYS AND checked_at
    GROUP BY ALL
)
SELECT check_date, max(loaded) FILTER (day = check_date) AS today_count, avg(loaded) AS avg_count,
    if(today_count < 0.5 * avg_count, 'LOW_VOLUME', if(today_count > 1.5 * avg_count, 'HIGH_VOLUME', 'NORMAL'))
        AS volume_status
FROM per_day
GROUP BY check_date
