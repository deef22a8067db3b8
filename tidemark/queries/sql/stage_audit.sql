SELECT _ingested_at::DATE AS ingest_date, outcome, count(*) AS row_count
FROM (
    SELECT _ingested_at, CASE
        WHEN asset_id IS NULL THEN 'NULL_ASSET_ID'
        WHEN date IS NULL THEN 'NULL_DATE'
        WHEN close IS NULL THEN 'NULL_CLOSE'
        WHEN close <= 0 THEN 'NON_POSITIVE_CLOSE'
    END AS outcome
    FROM {{finite_prices}}
    UNION ALL
    SELECT _ingested_at, if(standing = 1, 'KEPT', 'SUPERSEDED') FROM {{valid_prices}}
)
WHERE outcome IS NOT NULL
GROUP BY ALL
