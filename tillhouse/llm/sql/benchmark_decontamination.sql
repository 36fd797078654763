WITH split AS (
    SELECT is_item, id, row_number() OVER () AS number, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)),
placed AS (
    SELECT is_item, id, total, place, list(word) OVER (
        PARTITION BY number ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (SELECT is_item, id, number, len(words) AS total, unnest(words) AS word,
                 generate_subscripts(words, 1) AS place FROM split)),
windows AS (
    SELECT id AS item_id, ahead AS phrase FROM placed WHERE is_item AND len(ahead) = least(10, total)),
hits AS (
    SELECT id, item_id::VARCHAR AS item_id, unnest(range(place, place + len(phrase))) AS place
    FROM (SELECT id, place, ahead[:size] AS phrase
          FROM placed, (SELECT DISTINCT len(phrase) AS size FROM windows) WHERE NOT is_item)
    JOIN windows USING (phrase))
SELECT id AS doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM (SELECT id, len(words) AS n_words FROM split WHERE NOT is_item) LEFT JOIN hits USING (id)
GROUP BY id, n_words
