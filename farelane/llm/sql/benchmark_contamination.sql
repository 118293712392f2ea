WITH texts AS MATERIALIZED (
    SELECT is_item, id, row_number() OVER () AS row_no,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
),
starts AS (SELECT *, unnest(generate_series(1, len(words))) AS start FROM texts),
item_windows AS MATERIALIZED (
    SELECT id::VARCHAR AS item, least(len(words), 13) AS width, words[start:start + 12] AS passage
    FROM starts
    WHERE is_item AND len(passage) = width
),
hits AS (
    SELECT row_no, count(DISTINCT position) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (
        SELECT row_no, item, unnest(range(start, start + item_windows.width)) AS position
        FROM starts, (SELECT DISTINCT width FROM item_windows) AS widths, item_windows
        WHERE NOT is_item AND passage = words[start:start + widths.width - 1]
    )
    GROUP BY row_no
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM texts
LEFT JOIN hits USING (row_no)
WHERE NOT is_item
