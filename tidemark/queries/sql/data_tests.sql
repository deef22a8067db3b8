WITH prices AS {{stage_prices}}, sentiment AS {{stage_sentiment}}, dim AS {{dim_asset}}, fact AS {{compute_features}},
results(test_names, failures) AS (
    SELECT ['not_null:stg_prices.asset_id', 'not_null:stg_market_prices.asset_id'], count(*) - count(asset_id)
        FROM prices
    UNION ALL SELECT ['not_null:stg_prices.date', 'not_null:stg_market_prices.date'], count(*) - count(date) FROM prices
    UNION ALL SELECT ['not_null:stg_market_prices.close'], count(*) - count(close) FROM prices
    UNION ALL SELECT ['not_null:stg_sentiment.date', 'not_null:stg_market_sentiment.date'], count(*) - count(date)
        FROM sentiment
    UNION ALL SELECT ['not_null:stg_sentiment.fear_greed_value', 'not_null:stg_market_sentiment.fear_greed_value'],
        count(*) - count(fear_greed_value) FROM sentiment
    UNION ALL SELECT ['unique:stg_sentiment.date', 'unique:stg_market_sentiment.date'], count(*)
        FROM (SELECT date FROM sentiment GROUP BY date HAVING count(*) > 1)
    UNION ALL SELECT ['accepted_values:stg_market_sentiment.classification'], count(DISTINCT classification)
        FROM sentiment WHERE classification NOT IN ('Extreme Fear', 'Fear', 'Neutral', 'Greed', 'Extreme Greed')
    UNION ALL SELECT ['fear_greed_in_range'], count(*) FROM sentiment WHERE fear_greed_value NOT BETWEEN 0 AND 100
    UNION ALL SELECT ['not_null:dim_asset.asset_id'], count(*) - count(asset_id) FROM dim
    UNION ALL SELECT ['not_null:dim_asset.symbol'], count(*) - count(symbol) FROM dim
    UNION ALL SELECT ['not_null:dim_asset.first_seen_date'], count(*) - count(first_seen_date) FROM dim
    UNION ALL SELECT ['not_null:dim_asset.last_seen_date'], count(*) - count(last_seen_date) FROM dim
    UNION ALL SELECT ['unique:dim_asset.asset_id'], count(*)
        FROM (SELECT asset_id FROM dim GROUP BY asset_id HAVING count(*) > 1)
    UNION ALL SELECT ['not_null:fact_market_daily.asset_id'], count(*) - count(asset_id) FROM fact
    UNION ALL SELECT ['not_null:fact_market_daily.date'], count(*) - count(date) FROM fact
    UNION ALL SELECT ['not_null:fact_market_daily.close'], count(*) - count(close) FROM fact
    UNION ALL SELECT ['relationships:fact_market_daily.asset_id'], count(*) FROM fact ANTI JOIN dim USING (asset_id)
    UNION ALL SELECT ['fact_unique_key'], count(*)
        FROM (SELECT asset_id, date FROM fact GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT ['prices_non_negative'], count(*)
        FROM fact WHERE least(open, high, low, close, volume, market_cap) < 0
    UNION ALL SELECT ['no_future_dates'], count(*) FROM {{dq_no_future_dates}}
    UNION ALL SELECT ['accepted_values:mart_volatility.volatility_regime'], count(DISTINCT volatility_regime)
        FROM fact WHERE volatility_regime NOT IN ('LOW', 'NORMAL', 'HIGH', 'EXTREME')
)
SELECT unnest(test_names) AS test_name, failures, failures = 0 AS passed FROM results
