WITH listed AS (
    SELECT DISTINCT lower(trim(asset_id, ' ')) AS asset_id, true AS tracked FROM tracked_assets WHERE job_name = 'daily'
), priced AS (
    SELECT asset_id, max(date) AS last_date, count(*) AS days
    FROM {{stage_prices}}
    WHERE date <= DATE '2025-03-31'
    GROUP BY asset_id
)
SELECT asset_id, CASE
    WHEN days IS NULL THEN 'NEVER_SEEN'
    WHEN tracked IS NULL THEN 'UNTRACKED'
    WHEN last_date < DATE '2025-03-29' THEN 'STALE'
    ELSE 'OK'
END AS status, last_date, coalesce(days, 0) AS staged_days
FROM listed FULL JOIN priced USING (asset_id)
