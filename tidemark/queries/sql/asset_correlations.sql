-- Every comparable pair of assets by brute force, which only small inputs allow.
WITH returns AS {{quarter_returns}}
SELECT own.asset_id, other.asset_id AS other_asset_id, count(*)::INT AS common_days,
    corr(own.log_return_1d, other.log_return_1d) AS correlation
FROM returns AS own JOIN returns AS other ON own.date = other.date AND own.asset_id <> other.asset_id
GROUP BY ALL
HAVING count(*) >= 30
    AND min(own.log_return_1d) < max(own.log_return_1d) AND min(other.log_return_1d) < max(other.log_return_1d)
