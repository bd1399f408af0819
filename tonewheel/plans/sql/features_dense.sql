-- Checksums of each comment's dense single-precision vector.
SELECT row_id, (SELECT count(*) FROM saved_terms)::INT AS width, count(weight)::INT AS nonzeros,
       coalesce(sum(weight::FLOAT::DOUBLE), 0) AS weight_sum,
       coalesce(sum(weight::FLOAT::DOUBLE * term_index), 0) AS position_sum
FROM {{published_weights}}
GROUP BY row_id
