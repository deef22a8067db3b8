-- The latest delivery per date, valid or not.
SELECT date, value AS fear_greed_value, classification, _batch_id
FROM raw_sentiment
QUALIFY row_number() OVER (
    PARTITION BY date
    ORDER BY _ingested_at DESC NULLS LAST, _batch_id DESC NULLS LAST, value DESC NULLS LAST,
        classification DESC NULLS LAST
) = 1
