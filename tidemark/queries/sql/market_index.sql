SELECT date, count(*) AS members, sum(weight * log_return) / sum(weight) AS index_log_return,
    100 * exp(sum(sum(weight * log_return) / sum(weight)) OVER (ORDER BY date)) AS index_level,
    max(weight) / sum(weight) AS top_weight_share
FROM {{one_day_returns}}
WHERE weight > 0
GROUP BY date
