-- The 30,000 most frequent training terms, numbered in code-point order.
SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS term_index, doc_freq, total_count, idf
FROM (SELECT * FROM {{training_terms}} ORDER BY total_count DESC, term LIMIT 30000)
