-- Where the bare names of licence families stand in each document.
WITH worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM worded
), found AS (
    SELECT doc_id, place,
           CASE WHEN [word, lead(word) OVER own] = ['cc', 'by'] THEN 'cc-by'
                WHEN [word, lead(word) OVER own, lead(word, 2) OVER own] = ['general', 'public', 'license'] THEN 'gpl'
                WHEN [word, lead(word) OVER own, lead(word, 2) OVER own] = ['all', 'rights', 'reserved'] THEN 'reserved'
           END AS family
    FROM placed
    WINDOW own AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY family IS NOT NULL
)
SELECT doc_id, n_words, count(place) AS n_base, min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT family, ',' ORDER BY family), '') AS base_labels
FROM (SELECT doc_id, len(words) AS n_words FROM worded) LEFT JOIN found USING (doc_id)
GROUP BY doc_id, n_words
