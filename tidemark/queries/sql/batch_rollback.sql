WITH remaining AS (FROM raw_prices WHERE _batch_id IS DISTINCT FROM 'manual_20250310_143000'),
    restaged AS (WITH raw_prices AS (FROM remaining) FROM {{stage_prices}})
SELECT asset_id, date, if(restaged.close IS NULL, 'REMOVED', 'RESTORED') AS action,
    staged.close AS old_close, restaged.close AS new_close, restaged._batch_id AS new_batch_id
FROM {{stage_prices}} AS staged LEFT JOIN restaged USING (asset_id, date)
WHERE staged._batch_id = 'manual_20250310_143000'
