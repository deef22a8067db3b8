WITH trades AS (
    SELECT DISTINCT trade_id, asset_id, traded_at, CASE WHEN isfinite(price) THEN price END AS price,
        coalesce(isfinite(price) AND isfinite(quantity) AND price > 0 AND quantity > 0, false) AS valid
    FROM trade_ticks
), compared AS (
    SELECT *, CASE WHEN valid AND count(*) OVER around >= 3 THEN list_median(list(price) OVER around) END AS reference_price
    FROM trades
    WINDOW around AS (
        PARTITION BY asset_id, valid ORDER BY traded_at, trade_id ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING EXCLUDE CURRENT ROW
    )
)
SELECT * EXCLUDE (valid), CASE
    WHEN NOT valid THEN 'INVALID'
    WHEN price > 2 * reference_price OR price < reference_price / 2 THEN 'OFF_MARKET'
    ELSE 'OK'
END AS status
FROM compared
