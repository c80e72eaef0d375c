WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS place, is_item, doc_id, item_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id, NULL AS item_id, text FROM documents
          UNION ALL SELECT true, NULL, item_id::VARCHAR, text FROM benchmark)
), windows AS MATERIALIZED (
    SELECT item_id, least(len(words), 10) AS size,
           unnest(list_transform(range(greatest(len(words) - 9, 1)),
                                 lambda i: array_to_string(words[i + 1 : i + 10], ' '))) AS run
    FROM texts WHERE is_item AND len(words) > 0
), runs AS (
    SELECT place, pos, size, array_to_string(ahead[1 : size], ' ') AS run
    FROM (SELECT place, pos, list(word) OVER (
              PARTITION BY place ORDER BY pos ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
          FROM (SELECT place, unnest(words) AS word, generate_subscripts(words, 1) AS pos
                FROM texts WHERE NOT is_item))
    JOIN (SELECT DISTINCT size FROM windows) ON size <= len(ahead)
), hits AS (
    SELECT place, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM (SELECT place, item_id, unnest(range(pos, pos + size)) AS hit
          FROM runs JOIN windows USING (size, run))
    GROUP BY place
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (place)
WHERE NOT is_item
