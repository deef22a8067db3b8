SELECT symbol, any_value(COLUMNS(* EXCLUDE (symbol)) ORDER BY date DESC, asset_id DESC)
FROM {{mart_volatility}}
WHERE symbol IS NOT NULL AND date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'
GROUP BY symbol
