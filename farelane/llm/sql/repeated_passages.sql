-- For tables whose ids are filled and unique.
WITH words AS MATERIALIZED (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS position
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents)
),
windows AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY position
                               ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING) AS passage
    FROM words
),
judged AS (
    SELECT * EXCLUDE (passage),
        len(passage) = 50 AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS repeats
    FROM windows
),
marked AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY position ROWS 49 PRECEDING) AS cut
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (cut) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY position) FILTER (NOT cut), '')) AS kept_sha256
FROM documents
LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
