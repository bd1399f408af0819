-- Each segmented comment's vector under the published vectorizer; a null weight if it is zero.
WITH vocabulary AS (
    SELECT *, row_number() OVER (ORDER BY term) - 1 AS term_index FROM saved_terms
), known AS (
    SELECT row_id, term_index, logistic_weights, svm_weights, (1 + ln(gram_count)) * idf AS value
    FROM {{char_ngrams}} JOIN vocabulary ON gram = term
)
SELECT row_id, split, label, term_index, logistic_weights, svm_weights,
       value / sqrt(sum(value * value) OVER (PARTITION BY row_id)) AS weight
FROM segmented_comments LEFT JOIN known USING (row_id)
