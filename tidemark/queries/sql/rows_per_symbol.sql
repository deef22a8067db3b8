SELECT symbol, count(*) AS row_count FROM {{stage_prices}} GROUP BY symbol
