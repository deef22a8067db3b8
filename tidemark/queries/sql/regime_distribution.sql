SELECT volatility_regime, count(*) AS row_count,
    (row_number() OVER (ORDER BY count(*) DESC, volatility_regime NULLS LAST))::INT AS position
FROM {{compute_features}}
GROUP BY volatility_regime
