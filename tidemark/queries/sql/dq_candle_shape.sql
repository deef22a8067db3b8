FROM (
    SELECT asset_id, date, unnest(CASE
        WHEN high < low THEN ['HIGH_BELOW_LOW']
        WHEN high >= low THEN [
            if(open < low OR open > high, 'OPEN_OUTSIDE_RANGE', NULL),
            if(close < low OR close > high, 'CLOSE_OUTSIDE_RANGE', NULL)
        ]
    END) AS rule_name, open, high, low, close
    FROM {{stage_prices}}
)
WHERE rule_name IS NOT NULL
