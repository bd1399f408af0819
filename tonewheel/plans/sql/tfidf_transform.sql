-- Unit-length TF-IDF weights from logarithmic counts. A zero vector is the term -1.
WITH known AS (
    SELECT row_id, term_index, (1 + ln(gram_count)) * idf AS value
    FROM {{char_ngrams}} JOIN {{vectorize_corpus}} ON gram = term
)
SELECT row_id, coalesce(term_index, -1) AS term_index,
       coalesce(value / sqrt(sum(value * value) OVER (PARTITION BY row_id)), 0) AS weight
FROM segmented_comments LEFT JOIN known USING (row_id)
