-- The sum of each point's precision times its gain in recall.
SELECT run_name, class_index, positives,
       sum(true_positives / (true_positives + false_positives) * hits / nullif(positives, 0))
           AS average_precision
FROM {{curve_points}}
GROUP BY run_name, class_index, positives
