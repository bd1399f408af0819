-- The character 3-, 4- and 5-grams of each space-padded word.
WITH words AS (
    SELECT row_id, unnest(regexp_extract_all(lower(comment), '[^\t-\r\x1c-\x1f\x85\p{Z}]+')) AS word
    FROM segmented_comments
), padded AS (
    SELECT row_id, ' ' || word || ' ' AS text, unnest([3, 4, 5]) AS n FROM words
), starts AS (
    SELECT *, unnest(range(1, length(text) - n + 2)) AS start FROM padded
)
SELECT row_id, substring(text, start, n) AS gram, count(*)::INT AS gram_count
FROM starts
GROUP BY ALL
