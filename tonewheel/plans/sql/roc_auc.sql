-- The share of positive-negative pairs in which the positive scores higher, ties counting half.
SELECT run_name, class_index, positives, negatives,
       sum(hits * (negatives - false_positives + misses / 2))
           / nullif(positives::DOUBLE * negatives, 0) AS auc
FROM {{curve_points}}
GROUP BY run_name, class_index, positives, negatives
