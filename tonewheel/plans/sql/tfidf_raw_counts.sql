-- Unit-length TF-IDF weights from plain counts, for terms in at least three training rows.
WITH vocabulary AS (
    SELECT term, idf, (row_number() OVER (ORDER BY term) - 1)::INT AS term_index
    FROM (
        SELECT * FROM {{training_terms}}
        WHERE doc_freq >= 3 ORDER BY total_count DESC, term LIMIT 30000
    )
), known AS (
    SELECT row_id, term_index, gram_count * idf AS value
    FROM {{char_ngrams}} JOIN vocabulary ON gram = term
)
SELECT row_id, coalesce(term_index, -1) AS term_index,
       coalesce(value / sqrt(sum(value * value) OVER (PARTITION BY row_id)), 0) AS weight
FROM segmented_comments LEFT JOIN known USING (row_id)
