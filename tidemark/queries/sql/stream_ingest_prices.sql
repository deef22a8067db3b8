SELECT fetch_id, point_no, asset_id,
    upper(coalesce(sent_symbol, asset_id)) AS symbol, coalesce(sent_name, asset_id) AS name,
    date, close AS open, close AS high, close AS low, close, volume, market_cap,
    fetched_at AS _ingested_at, 'chart_api' AS _source, batch_id AS _batch_id
FROM {{tracked_points}}
WHERE job_name = 'daily' AND date >= fetched_at::DATE - 2
