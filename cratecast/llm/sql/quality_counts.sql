-- Each document's words, symbols, duplicate lines and repeated words, and whether it fails the base rules.
WITH worded AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
), runs AS (
    SELECT doc_id, place,
           list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS run
    FROM placed
), repeated AS (
    SELECT doc_id, unnest(range(place, place + 8)) AS place
    FROM (SELECT * FROM runs WHERE len(run) = 8 QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1)
), filled_lines AS (
    SELECT * FROM (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM worded)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
), counted AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           (SELECT count(*) - count(DISTINCT line) FROM filled_lines l WHERE l.doc_id = w.doc_id) AS n_dup_lines,
           (SELECT count(DISTINCT place) FROM repeated r WHERE r.doc_id = w.doc_id) AS n_repeat_words
    FROM worded w
)
SELECT *, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed FROM counted
