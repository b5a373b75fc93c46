WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
),
starts AS (SELECT *, unnest(range(1, len(words) + 1)) AS place FROM texts),
windows AS (
    SELECT DISTINCT item_id::VARCHAR AS item, least(len(words), 10) AS width,
        array_to_string(words[place:place + 9], ' ') AS passage
    FROM starts
    WHERE item_id IS NOT NULL AND place <= greatest(len(words) - 9, 1)
),
occurrences AS (
    SELECT doc_id, item, unnest(range(place, place + width)) AS word
    FROM (
        SELECT doc_id, place, width, array_to_string(words[place:place + width - 1], ' ') AS passage
        FROM starts, (SELECT DISTINCT width FROM windows)
        WHERE doc_id IS NOT NULL
    ) JOIN windows USING (width, passage)
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item)) AS items
    FROM occurrences
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    items IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE item_id IS NULL
