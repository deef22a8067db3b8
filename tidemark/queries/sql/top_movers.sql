SELECT date, if(return_1d > 0, 'UP', 'DOWN') AS direction,
    (row_number() OVER (PARTITION BY date, return_1d > 0 ORDER BY abs(return_1d) DESC, asset_id))::INT AS position,
    asset_id, close, return_1d
FROM {{one_day_returns}}
WHERE return_1d <> 0
QUALIFY position <= 10
