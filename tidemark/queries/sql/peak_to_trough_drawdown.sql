WITH days AS (
    SELECT asset_id, date, close, max(close) OVER (PARTITION BY asset_id ORDER BY date) AS peak FROM {{stage_prices}}
), troughs AS (
    SELECT asset_id, (close - peak) / peak AS max_drawdown, peak AS lost_peak,
        if(close < peak, date, NULL) AS trough_date
    FROM days
    QUALIFY row_number() OVER (PARTITION BY asset_id ORDER BY max_drawdown, date) = 1
)
SELECT asset_id, max_drawdown, min(date) FILTER (close = lost_peak AND date < trough_date) AS peak_date, trough_date,
    min(date) FILTER (close >= lost_peak AND date > trough_date) AS recovery_date
FROM troughs JOIN days USING (asset_id)
GROUP BY asset_id, max_drawdown, trough_date
