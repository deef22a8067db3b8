WITH decided AS (
    SELECT asset_id, date, coalesce(close / lag(close) OVER history, 1) AS growth,
        coalesce(lag(volatility_regime) OVER history IN ('LOW', 'NORMAL'), false) AS held
    FROM {{compute_features}}
    WINDOW history AS (PARTITION BY asset_id ORDER BY date)
), valued AS (
    SELECT *, held <> lag(held) OVER history AS switched,
        product(CASE WHEN held THEN growth ELSE 1 END) OVER history AS strategy, product(growth) OVER history AS hold
    FROM decided
    WINDOW history AS (PARTITION BY asset_id ORDER BY date)
), fallen AS (
    SELECT *, strategy / max(strategy) OVER history - 1 AS strategy_fall, hold / max(hold) OVER history - 1 AS hold_fall
    FROM valued
    WINDOW history AS (PARTITION BY asset_id ORDER BY date)
)
SELECT asset_id, count(*) AS days, count(*) FILTER (held) AS held_days, count(*) FILTER (switched) AS switches,
    arg_max(strategy, date) - 1 AS strategy_return, min(strategy_fall) AS strategy_drawdown,
    arg_max(hold, date) - 1 AS hold_return, min(hold_fall) AS hold_drawdown
FROM fallen
GROUP BY asset_id
