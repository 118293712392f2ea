-- For tables whose ids are filled and unique.
WITH RECURSIVE texts AS MATERIALIZED (
    SELECT doc_id,
        regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS position, len(words) AS n
    FROM texts
),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id,
        concat_ws(' ', word, lead(word, 1) OVER in_order, lead(word, 2) OVER in_order) AS shingle
    FROM words
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY position)
    QUALIFY position <= greatest(n - 2, 1)
),
sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS size
    FROM documents
    LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
),
entries AS (SELECT * FROM shingles JOIN sizes USING (doc_id)),
links AS MATERIALIZED (
    SELECT a.doc_id AS source, b.doc_id AS target
    FROM entries AS a
    JOIN entries AS b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
),
reachable AS (
    SELECT doc_id, doc_id AS member FROM documents
    UNION
    SELECT doc_id, target FROM reachable JOIN links ON source = member
)
SELECT doc_id, size AS n_shingles, min(member) AS component_id, count(*) AS component_size
FROM sizes
JOIN reachable USING (doc_id)
GROUP BY doc_id, size
