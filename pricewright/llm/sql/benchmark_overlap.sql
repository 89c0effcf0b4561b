-- Every window of every item, joined with every run of as many words in every document.
WITH texts AS (
    SELECT doc_id, NULL AS item_id, false AS is_item, text FROM documents
    UNION ALL
    SELECT NULL, item_id::VARCHAR, true, text FROM benchmark
),
split AS (
    SELECT * EXCLUDE (text), regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
),
windows AS (
    SELECT item_id, least(len(words), 10) AS size,
        unnest(list_transform(range(1, len(words) - size + 2), lambda i: words[i:i + size - 1])) AS run
    FROM split WHERE is_item AND len(words) > 0
),
runs AS (
    SELECT doc_id, unnest(range(1, len(words) - size + 2)) AS start,
        unnest(list_transform(range(1, len(words) - size + 2), lambda i: words[i:i + size - 1])) AS run
    FROM split, (SELECT DISTINCT size FROM windows) WHERE NOT is_item
),
hit_words AS (SELECT doc_id, item_id, unnest(range(start, start + size)) AS place FROM runs JOIN windows USING (run)),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_places, count(DISTINCT item_id) AS n_ids,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS ids
    FROM hit_words GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    coalesce(n_places, 0) AS n_hit,
    coalesce(n_ids, 0) AS n_items,
    sha256(coalesce(ids, '')) AS items_sha256,
    n_places IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (doc_id) WHERE NOT is_item
