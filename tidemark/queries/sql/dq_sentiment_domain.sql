FROM (
    SELECT date, unnest([
        if(date IS NULL, 'NULL_DATE', NULL),
        if(fear_greed_value IS NULL, 'NULL_VALUE', NULL),
        if(fear_greed_value NOT BETWEEN 0 AND 100, 'OUT_OF_RANGE', NULL),
        if(classification NOT IN ('Extreme Fear', 'Fear', 'Neutral', 'Greed', 'Extreme Greed'), 'UNKNOWN_LABEL', NULL)
    ]) AS rule_name, fear_greed_value, classification
    FROM {{latest_sentiment_deliveries}}
)
WHERE rule_name IS NOT NULL
