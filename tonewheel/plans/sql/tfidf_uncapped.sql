-- Unit-length TF-IDF weights from logarithmic counts, without a cap on the terms.
WITH vocabulary AS (
    SELECT term, idf, (row_number() OVER (ORDER BY term) - 1)::INT AS term_index
    FROM {{training_terms}}
), known AS (
    SELECT row_id, term_index, (1 + ln(gram_count)) * idf AS value
    FROM {{char_ngrams}} JOIN vocabulary ON gram = term
)
SELECT row_id, coalesce(term_index, -1) AS term_index,
       coalesce(value / sqrt(sum(value * value) OVER (PARTITION BY row_id)), 0) AS weight
FROM segmented_comments LEFT JOIN known USING (row_id)
