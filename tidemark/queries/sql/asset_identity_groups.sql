WITH RECURSIVE labels AS MATERIALIZED (
    SELECT asset_id, nullif(lower(name), '') AS label, max(date) AS last_date FROM {{stage_prices}} GROUP BY ALL
), reached(asset_id, origin) AS (
    SELECT asset_id, asset_id FROM labels
    UNION
    SELECT other.asset_id, origin
    FROM reached JOIN labels AS own USING (asset_id) JOIN labels AS other ON own.label = other.label
    WHERE origin < other.asset_id
)
SELECT asset_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
    first(asset_id) OVER (PARTITION BY group_id ORDER BY last_date DESC, asset_id) AS current_asset_id
FROM (
    SELECT asset_id, min(origin) AS group_id, max(last_date) AS last_date
    FROM reached JOIN labels USING (asset_id)
    GROUP BY asset_id
)
