-- The replayed daily checks.
SELECT checked_at::DATE AS check_date, checked_at
FROM generate_series(TIMESTAMP '2025-01-01 08:00:00', TIMESTAMP '2025-04-03 08:00:00', INTERVAL 1 DAY) AS t(checked_at)
