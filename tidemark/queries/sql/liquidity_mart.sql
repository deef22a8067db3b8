WITH days AS (
    SELECT asset_id, date, count(*) AS trades, sum(amount) AS notional, sum(amount) / sum(quantity) AS vwap,
        sum(if(side = 'buy', amount, 0)) / sum(amount) AS buy_share,
        any_value(venue ORDER BY venue_trades DESC, venue) AS top_venue, count(DISTINCT venue)::INT AS venues
    FROM (SELECT *, count(*) OVER (PARTITION BY asset_id, date, venue) AS venue_trades FROM {{valid_trades}})
    GROUP BY asset_id, date
)
SELECT days.*, close, if(market_cap > 0, notional / market_cap, NULL) AS turnover
FROM days LEFT JOIN {{stage_prices}} USING (asset_id, date)
