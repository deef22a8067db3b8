WITH split AS (
    SELECT line_id, line, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1) AS fields
    FROM price_csv_lines
    WHERE line <> '' AND NOT starts_with(line, 'ASSET_ID,SYMBOL,')
), texts AS (
    SELECT line_id, CASE WHEN len(fields) = 13 AND array_to_string(fields, ',') = line THEN [
        nullif(if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), '') FOR field IN fields
    ] END AS text
    FROM split
), typed AS (
    SELECT *, [if(isfinite(parsed), parsed, NULL) FOR parsed IN [
        try_cast(regexp_extract(field, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE) FOR field IN text
    ]] AS number
    FROM texts
)
SELECT line_id, if(text IS NULL, 'malformed', 'ok') AS status, text[1] AS asset_id, text[2] AS symbol, text[3] AS name,
    try_cast(regexp_extract(text[4], '^\d{4}-\d\d-\d\d$') AS DATE) AS date,
    number[5] AS open, number[6] AS high, number[7] AS low, number[8] AS close,
    number[9] AS volume, number[10] AS market_cap,
    try_cast(
        regexp_extract(text[11], '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?$') AS TIMESTAMP
    ) AS _ingested_at,
    text[12] AS _source, text[13] AS _batch_id
FROM typed
