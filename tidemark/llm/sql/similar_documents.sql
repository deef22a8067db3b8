WITH worded AS (
    SELECT doc_id, regexp_extract_all(lower(coalesce(text, '')), '[\pL\pN\pM]+') AS words FROM documents
), corpus AS (
    SELECT count(*) AS n_docs, avg(len(words)) AS mean_length FROM worded
), postings AS (
    SELECT doc_id, length, term, count(*)::DOUBLE AS tf, (count(*) OVER (PARTITION BY term))::DOUBLE AS df
    FROM (SELECT doc_id, len(words) AS length, unnest(words) AS term FROM worded)
    GROUP BY doc_id, length, term
), impacts AS (
    SELECT doc_id, term, greatest(1, round(pow(2, 22) * ln(1 + (n_docs - df + 0.5) / (df + 0.5))
        * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * length / mean_length)))) AS impact
    FROM postings, corpus
), scores AS (
    SELECT asking.doc_id AS query_id, found.doc_id, sum(found.impact) / pow(2, 22) AS score
    FROM impacts asking JOIN impacts found USING (term)
    WHERE asking.doc_id % 100 = 0
    GROUP BY ALL
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores QUALIFY rank <= 10
