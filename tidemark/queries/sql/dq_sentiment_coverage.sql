WITH expected AS (
    SELECT *, NOT EXISTS (FROM raw_sentiment WHERE date = day AND _ingested_at <= checked_at) AS missing
    FROM (SELECT *, check_date - unnest(range(7))::INT AS day FROM {{check_times}})
)
SELECT check_date, (count(*) FILTER (missing))::INT AS missing_days, min(day) FILTER (missing) AS first_missing,
    if(missing_days <= 1, 'OK', if(missing_days <= 3, 'WARN', 'FAIL')) AS status
FROM expected
GROUP BY check_date
