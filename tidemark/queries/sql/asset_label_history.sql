SELECT asset_id, (row_number() OVER versions)::INT AS version, symbol, name,
    valid_from, lead(valid_from) OVER versions AS valid_to, staged_days
FROM (
    SELECT asset_id, symbol, name, min(date) AS valid_from, count(*) AS staged_days
    FROM (
        SELECT *, row_number() OVER (PARTITION BY asset_id ORDER BY date)
            - row_number() OVER (PARTITION BY asset_id, symbol, name ORDER BY date) AS island
        FROM {{stage_prices}}
    )
    GROUP BY asset_id, symbol, name, island
)
WINDOW versions AS (PARTITION BY asset_id ORDER BY valid_from)
