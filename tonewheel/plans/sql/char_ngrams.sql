-- The character 3-, 4- and 5-grams of each segmented comment.
WITH texts AS (
    SELECT row_id, regexp_replace(lower(comment), '[\t-\r\x1c-\x1f\x85\p{Z}]{2,}', ' ', 'g') AS text,
           unnest([3, 4, 5]) AS n
    FROM segmented_comments
), starts AS (
    SELECT *, unnest(range(1, length(text) - n + 2)) AS start FROM texts
)
SELECT row_id, substring(text, start, n) AS gram, count(*)::INT AS gram_count
FROM starts
GROUP BY ALL
