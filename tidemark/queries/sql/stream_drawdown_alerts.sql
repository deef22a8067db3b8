WITH peaks AS (
    SELECT asset_id, date, max(close) OVER (PARTITION BY asset_id ORDER BY date ROWS 29 PRECEDING) AS peak
    FROM {{stage_prices}}
), priced AS MATERIALIZED (
    SELECT trades.*, peak
    FROM {{valid_trades}} AS trades ASOF JOIN peaks ON trades.asset_id = peaks.asset_id AND trades.date > peaks.date
)
SELECT asset_id, date, trade_id, traded_at, price, peak, count(*) OVER (PARTITION BY asset_id, date) AS breaches
FROM priced
WHERE (price - peak) / peak <= -0.2
QUALIFY row_number() OVER (PARTITION BY asset_id, date ORDER BY traded_at, trade_id) = 1
