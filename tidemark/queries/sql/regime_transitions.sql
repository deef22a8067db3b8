WITH days AS (FROM {{compute_features}} WHERE volatility_regime IS NOT NULL), counted AS (
    SELECT date_trunc('month', today.date)::DATE AS month_start, eve.volatility_regime AS from_regime,
        today.volatility_regime AS to_regime, count(*) AS transitions
    FROM days AS today JOIN days AS eve ON today.asset_id = eve.asset_id AND today.date = eve.date + 1
    GROUP BY ALL
)
SELECT *, transitions / sum(transitions) OVER (PARTITION BY month_start, from_regime) AS probability FROM counted
