-- Accuracy and macro precision, recall and F1 of each run.
WITH tallies AS (
    SELECT run_name, count(*) FILTER (label = class) AS truths,
           count(*) FILTER (predicted = class) AS predictions,
           count(*) FILTER (label = predicted) AS correct
    FROM (SELECT *, unnest(list_distinct([label, predicted])) AS class FROM {{usable_scores}})
    GROUP BY run_name, class
)
SELECT run_name, sum(truths)::BIGINT AS row_count, sum(correct) / sum(truths) AS accuracy,
       avg(correct / greatest(predictions, 1)) AS macro_precision,
       avg(correct / greatest(truths, 1)) AS macro_recall,
       avg(2 * correct / (truths + predictions)) AS macro_f1
FROM tallies
GROUP BY run_name
