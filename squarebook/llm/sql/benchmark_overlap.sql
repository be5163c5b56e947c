WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL SELECT NULL, item_id::VARCHAR, text FROM benchmark),
split AS (
    SELECT doc_id, item_id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts),
lengths AS (SELECT DISTINCT least(len(words), 10) AS length FROM split WHERE doc_id IS NULL AND len(words) > 0),
passages AS (
    SELECT doc_id, item_id, length,
           unnest([{'start': i, 'wording': array_to_string(words[i:i + length - 1], ' ')}
                   FOR i IN range(1, len(words) - length + 2)], recursive := true)
    FROM split JOIN lengths ON doc_id IS NOT NULL OR length = least(len(words), 10)),
hit_words AS (
    SELECT doc.doc_id, item.item_id, unnest(range(doc.start, doc.start + doc.length)) AS position
    FROM passages doc JOIN passages item USING (wording)
    WHERE doc.doc_id IS NOT NULL AND item.doc_id IS NULL),
hits AS (
    SELECT doc_id, count(DISTINCT position) AS positions, count(DISTINCT item_id) AS items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS listed
    FROM hit_words GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(positions, 0) AS n_hit, coalesce(items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256, n_hit > 0 AS contaminated
FROM split LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
