-- The 30 most frequent words. Ties go to the word seen first.
WITH texts AS (
    SELECT row_id, regexp_extract_all(comment, '[^\t-\r\x1c-\x1f\x85\p{Z}]+') AS words
    FROM segmented_comments
), occurrences AS (
    SELECT row_id, unnest(words) AS word, generate_subscripts(words, 1) AS word_no FROM texts
)
SELECT (row_number() OVER (ORDER BY count(*) DESC, min([row_id, word_no])))::INT AS place,
       word, count(*) AS word_count
FROM occurrences
GROUP BY word
QUALIFY place <= 30
