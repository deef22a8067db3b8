SELECT *, (final_close - first_close) / first_close AS revision
FROM (
    SELECT asset_id, date, count(*) AS deliveries, count(DISTINCT close) AS distinct_closes,
        arg_max(close, standing) AS first_close, arg_min(close, standing) AS final_close,
        min(close) AS min_close, max(close) AS max_close
    FROM {{valid_prices}}
    GROUP BY asset_id, date
)
WHERE distinct_closes > 1
