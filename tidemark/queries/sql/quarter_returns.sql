-- The log returns of the reporting quarter.
SELECT asset_id, date, log_return_1d
FROM {{compute_features}}
WHERE log_return_1d IS NOT NULL AND date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'
