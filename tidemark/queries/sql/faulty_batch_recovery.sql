WITH offers AS (
    SELECT * FROM {{valid_prices}}
    WHERE _batch_id IS NOT NULL AND _ingested_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY _batch_id, asset_id, date ORDER BY standing) = 1
), ratios AS (
    SELECT _batch_id, close / lead(close) OVER (PARTITION BY asset_id, date ORDER BY standing) AS ratio
    FROM offers QUALIFY ratio IS NOT NULL
), faulty AS (
    SELECT _batch_id, shift
    FROM (SELECT *, median(ratio) OVER (PARTITION BY _batch_id) AS shift FROM ratios)
    GROUP BY ALL
    HAVING count(*) >= 10 AND shift NOT BETWEEN 0.95 AND 1.05
        AND 5 * count_if(abs(ratio - shift) <= 0.01 * shift) >= 4 * count(*)
), won AS (
    SELECT asset_id, date, _batch_id AS withdrawn_batch_id, shift FROM {{stage_prices}} JOIN faulty USING (_batch_id)
), remaining AS (
    SELECT * FROM raw_prices ANTI JOIN faulty USING (_batch_id)
)
SELECT * FROM (WITH raw_prices AS (FROM remaining) SELECT * FROM {{compute_features}}) LEFT JOIN won USING (asset_id, date)
