SELECT fetch_id, point_no::INT AS point_no, asset_id, point_at, point_at::DATE AS date,
    json_extract_string(document, format('$.prices[{}][1]', point_no))::DOUBLE AS close,
    json_extract_string(document, format('$.total_volumes[{}][1]', point_no))::DOUBLE AS volume,
    json_extract_string(document, format('$.market_caps[{}][1]', point_no))::DOUBLE AS market_cap
FROM (
    SELECT *, epoch_ms(json_extract_string(document, format('$.prices[{}][0]', point_no))::DOUBLE::BIGINT) AS point_at
    FROM (
        SELECT *, unnest(range(json_array_length(document, '$.prices')::BIGINT)) AS point_no
        FROM {{price_answers}}
        WHERE reason IS NULL
    )
)
