SELECT fetch_id, batch_id, asset_id, reason, bool_or(reason IS NULL) OVER (PARTITION BY batch_id, asset_id) AS recovered
FROM {{price_answers}}
QUALIFY reason IS NOT NULL
