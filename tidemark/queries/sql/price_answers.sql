-- Every price answer with its three lists and the reason, if any, why it is unusable.
WITH documents AS (
    SELECT *, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END END AS document
    FROM price_payloads
), lists AS (
    SELECT fetch_id, unnest(json_extract(document, ['$.prices', '$.total_volumes', '$.market_caps'])) AS list
    FROM documents
), misshapen AS (
    SELECT fetch_id FROM lists WHERE json_type(list) NOT IN ('NULL', 'ARRAY')
    UNION
    SELECT fetch_id
    FROM (SELECT fetch_id, unnest(json_extract(list, '$[*]')) AS pair FROM lists)
    WHERE (
        json_array_length(pair) = 2
        AND json_type(pair, '$[0]') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
        AND try_cast(pair ->> 0 AS DOUBLE) BETWEEN 0 AND epoch_ms(TIMESTAMP '9999-12-31 23:59:59.999')
        AND try_cast(pair ->> 0 AS DOUBLE) % 1 = 0
        AND json_type(pair, '$[1]') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'NULL')
        AND isfinite(coalesce(try_cast(pair ->> 1 AS DOUBLE), 0))
    ) IS NOT TRUE
)
SELECT *, CASE
    WHEN http_status IS NULL THEN 'NO_RESPONSE'
    WHEN http_status <> 200 THEN 'HTTP_ERROR'
    WHEN document IS NULL THEN 'NOT_JSON_OBJECT'
    WHEN fetch_id IN (FROM misshapen) THEN 'BAD_SHAPE'
END AS reason
FROM documents
