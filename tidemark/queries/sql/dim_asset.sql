SELECT asset_id, symbol, name, min(date) AS first_seen_date, max(date) AS last_seen_date
FROM {{stage_prices}}
GROUP BY ALL
