-- One row per asset, with the labels of its latest day.
SELECT asset_id, last(symbol ORDER BY date) AS symbol, last(name ORDER BY date) AS name,
    min(date) AS first_seen_date, max(date) AS last_seen_date
FROM {{stage_prices}}
GROUP BY asset_id
