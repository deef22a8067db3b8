SELECT asset_id, close, min(date) AS start_date, max(date) AS end_date, count(*) AS row_count
FROM (
    SELECT *, row_number() OVER (PARTITION BY asset_id ORDER BY date)
        - row_number() OVER (PARTITION BY asset_id, close ORDER BY date) AS island
    FROM {{stage_prices}}
)
GROUP BY asset_id, close, island
HAVING count(*) >= 5
