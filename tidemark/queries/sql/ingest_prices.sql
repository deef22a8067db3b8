SELECT * EXCLUDE (fetch_id, point_no) FROM {{stream_ingest_prices}}
