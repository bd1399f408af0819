-- The different stopwords, lower case and with underscores between their syllables.
SELECT DISTINCT term, contains(term, '_') AS is_phrase
FROM (
    SELECT array_to_string(regexp_extract_all(lower(line_text), '[^\t-\r\x1c-\x1f\x85\p{Z}]+'), '_') AS term
    FROM stopword_lines
)
WHERE term <> ''
