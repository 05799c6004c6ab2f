-- Compare all documents that share a shingle, and follow the links to their end.
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), held AS MATERIALIZED (
    SELECT DISTINCT doc_id,
           concat_ws(' ', word, lead(word, 1) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w) AS shingle
    FROM placed
    WINDOW w AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 3, 1)
), sized AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN held USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common FROM held a JOIN held b USING (shingle) GROUP BY ALL
), linked AS MATERIALIZED (
    SELECT one, other
    FROM shared
    JOIN sized a ON a.doc_id = one
    JOIN sized b ON b.doc_id = other
    WHERE 100 * common >= 80 * (a.n_shingles + b.n_shingles - common)
), reached (doc_id, found) AS (
    SELECT doc_id, doc_id FROM sized
    UNION
    SELECT doc_id, other FROM reached JOIN linked ON one = found
)
SELECT doc_id, n_shingles, min(found) AS component_id, min(found) = doc_id AS kept
FROM sized
JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
