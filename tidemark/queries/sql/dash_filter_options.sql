WITH mart AS {{mart_volatility}}
SELECT symbol, row_number() OVER (ORDER BY symbol) AS position, row_number() OVER (ORDER BY symbol) <= 3 AS is_default,
    (SELECT min(date) FROM mart) AS min_date, (SELECT max(date) FROM mart) AS max_date
FROM (SELECT DISTINCT symbol FROM mart WHERE symbol IS NOT NULL)
