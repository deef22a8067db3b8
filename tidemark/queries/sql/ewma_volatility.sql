SELECT asset_id, date, ewma_volatility, CASE
    WHEN ewma_volatility < 0.02 THEN 'LOW'
    WHEN ewma_volatility < 0.05 THEN 'NORMAL'
    WHEN ewma_volatility < 0.08 THEN 'HIGH'
    WHEN ewma_volatility >= 0.08 THEN 'EXTREME'
END AS ewma_regime
FROM (
    SELECT *, sqrt(list_reduce(squares, lambda variance, square: 0.94 * variance + 0.06 * square)) AS ewma_volatility
    FROM (
        SELECT asset_id, date,
            list(log_return_1d ** 2) FILTER (log_return_1d IS NOT NULL) OVER (PARTITION BY asset_id ORDER BY date)
                AS squares
        FROM {{compute_features}}
    )
)
