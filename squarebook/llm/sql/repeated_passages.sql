WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS position FROM split),
windows AS (
    SELECT *, if(position + 50 <= n_words, string_agg(word, ' ') OVER onward, NULL) AS wording
    FROM placed WINDOW onward AS (PARTITION BY doc_id ORDER BY position ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)),
owners AS (SELECT wording, min(doc_id) AS first_doc FROM windows GROUP BY wording),
judged AS (
    SELECT doc_id, position, word, coalesce(bool_or(first_doc < doc_id) OVER covering, false) AS goes
    FROM windows LEFT JOIN owners USING (wording)
    WINDOW covering AS (PARTITION BY doc_id ORDER BY position ROWS BETWEEN 49 PRECEDING AND CURRENT ROW))
SELECT doc_id, count(word) AS n_words, count(word) FILTER (goes) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY position) FILTER (NOT goes), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
