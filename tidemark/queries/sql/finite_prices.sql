-- RAW prices with NaN and infinite amounts as null.
SELECT * REPLACE (
    if(isfinite(open), open, NULL) AS open,
    if(isfinite(high), high, NULL) AS high,
    if(isfinite(low), low, NULL) AS low,
    if(isfinite(close), close, NULL) AS close,
    if(isfinite(volume), volume, NULL) AS volume,
    if(isfinite(market_cap), market_cap, NULL) AS market_cap
)
FROM raw_prices
