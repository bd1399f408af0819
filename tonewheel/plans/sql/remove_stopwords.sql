-- Segmented comments without their stopwords, and with them again if nothing else is left.
WITH tokens AS (
    SELECT row_id, unnest(string_split(comment, ' ')) AS token,
           generate_subscripts(string_split(comment, ' '), 1) AS place
    FROM segmented_comments
), kept AS (
    SELECT row_id, string_agg(token, ' ' ORDER BY place) AS joined
    FROM tokens
    WHERE token <> '' AND lower(token) NOT IN (SELECT term FROM {{stopword_lexicon_scan}})
    GROUP BY row_id
), trimmed AS (
    SELECT row_id, comment,
           CASE WHEN comment IS NOT NULL THEN regexp_extract(
               coalesce(joined, ''), '(?s)[^\t-\r\x1c-\x1f\x85\p{Z}](.*[^\t-\r\x1c-\x1f\x85\p{Z}])?'
           ) END AS kept_text
    FROM segmented_comments LEFT JOIN kept USING (row_id)
)
SELECT row_id, kept_text, coalesce(nullif(kept_text, ''), comment) AS text,
       coalesce(kept_text = '', false) AS emptied
FROM trimmed
