SELECT asset_id, earlier + 1 AS gap_start, date - 1 AS gap_end, (date - earlier - 1)::INT AS missing_days
FROM (SELECT *, lag(date) OVER (PARTITION BY asset_id ORDER BY date) AS earlier FROM {{stage_prices}})
WHERE date - earlier > 1
