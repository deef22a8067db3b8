SELECT asset_id, count(*) AS pairs,
    if(count(DISTINCT index_log_return) > 1, regr_slope(log_return, index_log_return), NULL) AS beta,
    avg(log_return) - beta * avg(index_log_return) AS alpha,
    if(beta IS NOT NULL AND count(DISTINCT log_return) > 1, corr(log_return, index_log_return) ** 2, NULL) AS r_squared
FROM {{one_day_returns}} JOIN {{market_index}} USING (date)
WHERE log_return IS NOT NULL
GROUP BY asset_id
HAVING count(*) >= 30
