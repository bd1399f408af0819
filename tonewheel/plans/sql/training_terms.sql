-- The grams in at least two and at most 95% of the training rows, with their weights.
WITH train AS (SELECT row_id, count(*) OVER () AS n FROM segmented_comments WHERE split = 'train')
SELECT gram AS term, count(*) AS doc_freq, sum(gram_count)::BIGINT AS total_count,
       ln((1 + n) / (1 + count(*))) + 1 AS idf
FROM {{char_ngrams}} JOIN train USING (row_id)
GROUP BY gram, n
HAVING count(*) BETWEEN 2 AND 0.95 * n
