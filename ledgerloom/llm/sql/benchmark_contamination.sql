WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words, least(len(words), 13) AS own_width
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
), passages AS MATERIALIZED (
    SELECT is_item, id, width, unnest(generate_series(1, len(words) - width + 1)) AS place,
           unnest([array_to_string(words[i : i + width - 1], ' ') FOR i IN generate_series(1, len(words) - width + 1)]) AS passage
    FROM texts JOIN (SELECT DISTINCT own_width AS width FROM texts WHERE is_item AND own_width > 0)
        ON NOT is_item OR width = own_width
), hits AS (
    SELECT d.id, i.id::VARCHAR AS item, d.place + unnest(range(d.width)) AS place
    FROM passages d JOIN passages i ON d.passage = i.passage WHERE i.is_item AND NOT d.is_item
)
SELECT id AS doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT id, len(words) AS n_words FROM texts WHERE NOT is_item) LEFT JOIN hits USING (id)
GROUP BY id, n_words
