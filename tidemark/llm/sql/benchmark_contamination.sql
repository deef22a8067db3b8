WITH texts AS (
    SELECT 'document' AS side, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', item_id, text FROM benchmark
), worded AS (
    SELECT side, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), windows AS (
    SELECT id AS item_id, size,
        unnest([array_to_string(words[start:start + size - 1], ' ') FOR start IN range(1, len(words) - size + 2)]) AS phrase
    FROM (SELECT *, least(len(words), 13) AS size FROM worded WHERE side = 'item' AND len(words) > 0)
), passages AS (
    SELECT id AS doc_id, unnest(range(1, len(words) - size + 2)) AS first,
        unnest([array_to_string(words[start:start + size - 1], ' ') FOR start IN range(1, len(words) - size + 2)]) AS phrase
    FROM worded, (SELECT DISTINCT size FROM windows) WHERE side = 'document'
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (SELECT doc_id, item_id::VARCHAR AS item, unnest(range(first, first + size)) AS word
          FROM passages JOIN windows USING (phrase))
    GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM worded LEFT JOIN hits ON id = hits.doc_id
WHERE side = 'document'
