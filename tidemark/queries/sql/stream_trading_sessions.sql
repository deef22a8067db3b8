WITH marked AS (
    SELECT *, traded_at > lag(traded_at) OVER (PARTITION BY asset_id ORDER BY traded_at) + INTERVAL 30 MINUTES AS opens
    FROM {{valid_trades}}
)
SELECT asset_id, min(traded_at) AS session_start, max(traded_at) AS session_end, count(*) AS trades,
    sum(amount) AS notional
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY asset_id ORDER BY traded_at) AS stretch FROM marked)
GROUP BY asset_id, stretch
