WITH early AS (FROM raw_prices WHERE _ingested_at < TIMESTAMP '2025-01-01'),
    dim AS (WITH raw_prices AS (FROM early) FROM {{dim_asset}})
SELECT asset_id, count(*) AS orphan_rows, min(date) AS first_date, max(date) AS last_date
FROM {{stage_prices}} ANTI JOIN dim USING (asset_id)
GROUP BY asset_id
