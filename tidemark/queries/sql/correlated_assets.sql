SELECT asset_id,
    (row_number() OVER (PARTITION BY asset_id ORDER BY round(correlation, 9) DESC, other_asset_id))::INT AS position,
    other_asset_id, common_days, correlation
FROM {{asset_correlations}}
QUALIFY position <= 3
