-- Shape, non-zeros and density of each split's matrix under the published vectorizer.
SELECT split, count(DISTINCT row_id) AS row_count, (SELECT count(*) FROM saved_terms) AS term_count,
       count(weight) AS nonzeros, count(*) - count(weight) AS zero_rows,
       count(weight) / (count(DISTINCT row_id) * (SELECT count(*) FROM saved_terms)) AS density
FROM {{published_weights}}
GROUP BY split
