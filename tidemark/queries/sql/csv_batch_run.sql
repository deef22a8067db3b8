WITH raw_prices AS (SELECT * FROM {{read_price_csv}} WHERE status = 'ok')
SELECT * FROM {{compute_features}}
