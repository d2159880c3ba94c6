WITH RECURSIVE texts AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+'
           ) AS words
    FROM documents
), tokens AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), shingles AS (
    SELECT DISTINCT doc_id,
           concat_ws(' ', word, lead(word) OVER text, lead(word, 2) OVER text) AS shingle
    FROM tokens
    WINDOW text AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place = 1 OR lead(word, 2) OVER text IS NOT NULL
), sizes AS (
    SELECT doc_id, count(shingle) AS size FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY ALL
), members AS (
    SELECT * FROM shingles JOIN sizes USING (doc_id)
), links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM members AS a
    JOIN members AS b ON a.shingle = b.shingle AND 100 * a.size >= 90 * b.size
    GROUP BY one, other, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
), reachable(doc_id, origin) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT other, origin FROM reachable JOIN links ON one = doc_id WHERE origin < other
)
SELECT doc_id, size AS n_shingles, min(origin) AS component_id
FROM sizes
JOIN reachable USING (doc_id)
GROUP BY ALL
