WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM lowered_documents
    UNION ALL
    SELECT true, item_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') FROM benchmark
), split AS (
    SELECT is_item, id, regexp_extract_all(text, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words, len(words) AS total
    FROM texts
), tails AS (
    SELECT is_item, id, total, place, list(word) OVER (PARTITION BY is_item, id ORDER BY place ROWS 12 PRECEDING) AS tail
    FROM (SELECT is_item, id, total, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
), windows AS (
    SELECT id::VARCHAR AS item, tail FROM tails WHERE is_item AND place >= least(total, 13)
), occurrences AS (
    SELECT id, item, unnest(range(place - width, place)) AS hit
    FROM (SELECT id, place, width, tail[-width:] AS tail
          FROM tails, (SELECT DISTINCT len(tail) AS width FROM windows)
          WHERE NOT is_item AND place >= width)
    JOIN windows USING (tail)
)
SELECT id AS doc_id, total AS n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= total AS contaminated
FROM split
LEFT JOIN occurrences USING (id)
WHERE NOT is_item
GROUP BY id, total
