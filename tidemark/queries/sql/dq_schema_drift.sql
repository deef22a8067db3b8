WITH answers AS (
    SELECT 'prices' AS feed, ['prices', 'total_volumes', 'market_caps'] AS expected,
        fetch_id, fetched_at, http_status, body
    FROM price_payloads
    UNION ALL
    SELECT 'sentiment', ['data'], fetch_id, fetched_at, http_status, body FROM sentiment_payloads
), objects AS MATERIALIZED (
    FROM answers WHERE http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END
), members AS (
    SELECT feed, fetch_id, fetched_at, expected, unnest(json_keys(body)) AS field_name,
        unnest(json_type(body, '$.*')) AS kind, generate_subscripts(json_keys(body), 1) AS place
    FROM objects
    UNION ALL
    SELECT feed, fetch_id, fetched_at, expected, unnest(expected), 'ABSENT', 0 FROM objects
), findings AS (
    FROM members QUALIFY place = max(place) OVER (PARTITION BY feed, fetch_id, field_name)
)
SELECT feed, fetched_at::DATE AS fetch_date, field_name,
    if(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE'), 'number', if(kind = 'VARCHAR', 'string', lower(kind))) AS json_type,
    count(*) AS responses,
    if(list_contains(expected, field_name), if(kind = 'ARRAY', 'OK', 'DRIFT'), 'EXTRA') AS verdict
FROM findings
GROUP BY ALL
