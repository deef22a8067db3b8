WITH distances AS (
    SELECT *, abs(log_return_1d - median(log_return_1d) OVER (PARTITION BY asset_id)) AS distance
    FROM {{compute_features}}
    WHERE log_return_1d IS NOT NULL
), spreads AS (
    SELECT asset_id, median(distance) AS mad FROM distances GROUP BY asset_id HAVING count(*) >= 20 AND mad > 0
)
SELECT asset_id, date, close, log_return_1d, distance / mad AS score
FROM distances JOIN spreads USING (asset_id)
WHERE distance / mad > 10
