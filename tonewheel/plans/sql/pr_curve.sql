-- Precision and recall at every threshold.
SELECT run_name, class_index, threshold, true_positives + false_positives AS flagged,
       true_positives, true_positives / flagged AS "precision",
       true_positives / nullif(positives, 0) AS recall
FROM {{curve_points}}
