-- Staged prices with the log return on, and the market cap of, exactly the day before.
SELECT today.asset_id, today.date, today.close, ln(today.close / eve.close) AS log_return,
    (today.close - eve.close) / eve.close AS return_1d, eve.market_cap AS weight
FROM {{stage_prices}} AS today
LEFT JOIN {{stage_prices}} AS eve ON today.asset_id = eve.asset_id AND today.date = eve.date + 1
