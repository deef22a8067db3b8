WITH delivered AS (
    SELECT _batch_id, count(*) AS raw_rows,
        min(_ingested_at) AS first_ingested_at, max(_ingested_at) AS last_ingested_at
    FROM raw_prices
    GROUP BY _batch_id
), usable AS (
    SELECT _batch_id AS batch, count(*) AS valid_rows, count(DISTINCT asset_id) AS assets,
        min(date) AS min_date, max(date) AS max_date, count(*) FILTER (standing = 1) AS staged_rows
    FROM {{valid_prices}}
    GROUP BY _batch_id
)
SELECT _batch_id, raw_rows, coalesce(valid_rows, 0) AS valid_rows, coalesce(assets, 0) AS assets, min_date, max_date,
    first_ingested_at, last_ingested_at, coalesce(staged_rows, 0) AS staged_rows
FROM delivered LEFT JOIN usable ON _batch_id IS NOT DISTINCT FROM batch
