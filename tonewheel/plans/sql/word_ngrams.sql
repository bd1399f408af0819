-- The runs of 3, 4 and 5 tokens of each segmented comment.
WITH texts AS (
    SELECT row_id, regexp_extract_all(lower(comment), '[\p{L}\p{N}_]{2,}') AS tokens,
           unnest([3, 4, 5]) AS n
    FROM segmented_comments
), starts AS (
    SELECT *, unnest(range(1, len(tokens) - n + 2)) AS start FROM texts
)
SELECT row_id, array_to_string(tokens[start : start + n - 1], ' ') AS gram,
       count(*)::INT AS gram_count
FROM starts
GROUP BY ALL
