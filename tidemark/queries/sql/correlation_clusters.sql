WITH RECURSIVE linked AS MATERIALIZED (FROM {{asset_correlations}} WHERE correlation >= 0.7),
reached(asset_id, origin) AS (
    SELECT asset_id, asset_id FROM {{quarter_returns}} GROUP BY asset_id HAVING count(*) >= 30
    UNION
    SELECT other_asset_id, origin FROM reached JOIN linked USING (asset_id) WHERE origin < other_asset_id
)
SELECT asset_id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size,
    (SELECT count(*) FROM linked WHERE linked.asset_id = reached.asset_id) AS links
FROM reached
GROUP BY asset_id
