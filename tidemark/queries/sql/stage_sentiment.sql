SELECT date, value AS fear_greed_value, label AS classification, _batch_id
FROM (SELECT *, trim(classification, ' ') AS label FROM raw_sentiment)
WHERE date IS NOT NULL AND value BETWEEN 0 AND 100
QUALIFY row_number() OVER (
    PARTITION BY date
    ORDER BY _ingested_at DESC NULLS LAST, _batch_id DESC NULLS LAST, value DESC, label DESC NULLS LAST
) = 1
