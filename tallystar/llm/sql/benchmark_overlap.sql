WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)),
words AS (
    SELECT doc_id, item_id, len(words) AS n, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts),
runs AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id, item_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM words),
sought AS (SELECT item_id, word, run FROM runs WHERE doc_id IS NULL AND place <= greatest(n - 9, 1)),
hits AS (
    SELECT d.doc_id, s.item_id::VARCHAR AS item_id, unnest(range(d.place, d.place + len(s.run))) AS place
    FROM (SELECT doc_id, place, run[:length] AS run FROM runs, (SELECT DISTINCT len(run) AS length FROM sought)) d
    JOIN sought s USING (run))
SELECT doc_id, len(words) AS n_words, count(DISTINCT place) AS n_hit, count(DISTINCT h.item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT h.item_id, ',' ORDER BY h.item_id), '')) AS items_sha256,
    count(place) > 0 AS contaminated
FROM texts LEFT JOIN hits h USING (doc_id) WHERE doc_id IS NOT NULL GROUP BY ALL
