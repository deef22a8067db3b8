WITH bars AS (
    SELECT asset_id, date_trunc('month', date)::DATE AS month_start, count(*)::INT AS days,
        first(open ORDER BY date) AS open, max(high) AS high, min(low) AS low, last(close ORDER BY date) AS close,
        sum(volume) AS volume
    FROM {{stage_prices}}
    GROUP BY ALL
)
SELECT bars.*, (bars.close - earlier.close) / earlier.close AS month_return
FROM bars
LEFT JOIN bars AS earlier
    ON bars.asset_id = earlier.asset_id AND bars.month_start = earlier.month_start + INTERVAL 1 MONTH
