WITH runs AS (SELECT *, coalesce(_ingested_at >= TIMESTAMP '2025-03-01', false) AS is_second FROM raw_prices),
    stored AS (WITH raw_prices AS (FROM runs WHERE NOT is_second) FROM {{current_assets}}),
    offered AS (WITH raw_prices AS (FROM runs WHERE is_second) FROM {{current_assets}})
SELECT asset_id, offered.symbol, offered.name, stored.first_seen_date, offered.last_seen_date, 'UPDATED' AS action
FROM stored JOIN offered USING (asset_id)
UNION ALL SELECT *, 'INSERTED' FROM offered ANTI JOIN stored USING (asset_id)
UNION ALL SELECT *, 'KEPT' FROM stored ANTI JOIN offered USING (asset_id)
