SELECT class AS classification, volatility_regime, count(*) AS row_count, avg(log_return_1d) AS mean_log_return,
    stddev_samp(log_return_1d) AS stddev_log_return, count(*) FILTER (return_1d > 0) / count(*) AS up_share
FROM (
    SELECT *, coalesce(classification, 'NONE') AS class
    FROM {{compute_features}} LEFT JOIN {{stage_sentiment}} USING (date)
    WHERE volatility_regime IS NOT NULL
)
GROUP BY CUBE (class, volatility_regime)
HAVING count(*) > 0
