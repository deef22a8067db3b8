-- The entries of all usable sentiment answers as RAW rows, with the job that fetched them.
WITH lists AS (
    SELECT *, CASE WHEN json_valid(body) THEN json_extract(body, '$.data[*]') END AS entries
    FROM sentiment_payloads
    WHERE http_status = 200
), entries AS (
    SELECT *, unnest(entries) AS entry
    FROM lists
    WHERE list_bool_and([coalesce(json_type(element) = 'OBJECT', false) FOR element IN entries])
), numbers AS (
    SELECT *,
        try_cast(regexp_extract(entry ->> 'timestamp', '^-?[0-9]+$') AS BIGINT) AS seconds,
        try_cast(regexp_extract(entry ->> 'value', '^-?[0-9]+$') AS INT) AS value
    FROM entries
)
SELECT
    CASE WHEN seconds BETWEEN epoch(TIMESTAMP '0001-01-01') AND epoch(TIMESTAMP '9999-12-31 23:59:59')
        THEN epoch_ms(seconds * 1000)::DATE
    END AS date,
    value, entry ->> 'value_classification' AS classification,
    fetched_at AS _ingested_at, 'mood_api' AS _source, batch_id AS _batch_id, job_name
FROM numbers
