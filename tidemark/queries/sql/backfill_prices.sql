SELECT asset_id, upper(coalesce(sent_symbol, asset_id[:5])) AS symbol,
    coalesce(sent_name, array_to_string([
        if(i > 1 AND regexp_matches(asset_id[i - 1], '\pL'), lower(asset_id[i]), upper(asset_id[i]))
        FOR i IN range(1, length(asset_id) + 1)
    ], ''), '') AS name,
    date, close AS open, close AS high, close AS low, close, volume, market_cap,
    fetched_at AS _ingested_at, 'chart_api' AS _source, batch_id AS _batch_id
FROM {{tracked_points}}
WHERE job_name = 'manual' AND date >= fetched_at::DATE - 365
