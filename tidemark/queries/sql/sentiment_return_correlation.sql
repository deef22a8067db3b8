WITH days AS {{compute_features}}, pairs AS (
    SELECT today.asset_id,
        if(today.return_1d IS NOT NULL, today.fear_greed, NULL) AS x0,
        if(today.fear_greed IS NOT NULL, today.return_1d, NULL) AS y0,
        if(morrow.return_1d IS NOT NULL, today.fear_greed, NULL) AS x1,
        if(today.fear_greed IS NOT NULL, morrow.return_1d, NULL) AS y1
    FROM days AS today LEFT JOIN days AS morrow ON today.asset_id = morrow.asset_id AND morrow.date = today.date + 1
)
SELECT asset_id,
    count(x0) AS same_day_pairs,
    if(count(x0) >= 3 AND count(DISTINCT x0) > 1 AND count(DISTINCT y0) > 1, corr(x0, y0), NULL) AS same_day_corr,
    count(x1) AS next_day_pairs,
    if(count(x1) >= 3 AND count(DISTINCT x1) > 1 AND count(DISTINCT y1) > 1, corr(x1, y1), NULL) AS next_day_corr
FROM pairs
GROUP BY asset_id
