SELECT asset_id, date, symbol, fear_greed, return_1d, volatility_regime,
    population / count(*) OVER (PARTITION BY volatility_regime) AS weight
FROM (
    SELECT *, count(*) OVER (PARTITION BY volatility_regime) AS population
    FROM {{mart_volatility}}
    WHERE fear_greed IS NOT NULL AND volatility_regime IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY volatility_regime ORDER BY sha256(asset_id || '|' || strftime(date, '%Y-%m-%d'))
    ) <= 500
)
