-- The points of answers for assets on their job's list, with the labels that the metadata answer sent.
WITH metadata AS (
    SELECT fetch_id, CASE WHEN json_valid(body) THEN body::JSON END AS document
    FROM asset_meta_payloads
    WHERE http_status = 200
)
SELECT points.*, calls.job_name, calls.fetched_at, calls.batch_id,
    CASE WHEN json_type(document, '$.symbol') = 'VARCHAR' THEN document ->> '$.symbol' END AS sent_symbol,
    CASE WHEN json_type(document, '$.name') = 'VARCHAR' THEN document ->> '$.name' END AS sent_name
FROM {{parse_price_payloads}} AS points
JOIN price_payloads AS calls USING (fetch_id)
LEFT JOIN metadata USING (fetch_id)
WHERE EXISTS (FROM tracked_assets WHERE asset_id = calls.asset_id AND job_name = calls.job_name)
