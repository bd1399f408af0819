-- True and false positive rates at every threshold.
SELECT run_name, class_index, threshold, true_positives, false_positives,
       true_positives / nullif(positives, 0) AS tpr, false_positives / nullif(negatives, 0) AS fpr
FROM {{curve_points}}
