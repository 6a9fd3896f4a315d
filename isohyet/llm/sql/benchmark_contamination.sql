WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION ALL
    SELECT true, item_id, text FROM benchmark
), worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), phrases AS (
    SELECT id::VARCHAR AS item_id, least(len(words), 10) AS width, unnest(
        [array_to_string(words[n:n + 9], ' ') FOR n IN range(1, greatest(len(words) - 9, 1) + 1)]
    ) AS phrase
    FROM worded WHERE is_item AND len(words) > 0
), runs AS (
    SELECT id, unnest(range(1, len(words) - width + 2)) AS first_word, unnest(
        [array_to_string(words[n:n + width - 1], ' ') FOR n IN range(1, len(words) - width + 2)]
    ) AS phrase
    FROM worded, (SELECT DISTINCT width FROM phrases) WHERE NOT is_item
), hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM (
        SELECT id, item_id, unnest(range(first_word, first_word + width)) AS word
        FROM runs JOIN phrases USING (phrase)
    )
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    hits.n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (id)
WHERE NOT is_item
