-- Each run's classes, followed by its accuracy and its plain and weighted means.
WITH tallies AS (
    SELECT run_name, class, count(*) FILTER (label = class) AS support,
           count(*) FILTER (predicted = class) AS predictions,
           count(*) FILTER (label = predicted) AS correct
    FROM (SELECT *, unnest(list_distinct([label, predicted])) AS class FROM {{usable_scores}})
    GROUP BY run_name, class
), classes AS (
    SELECT run_name, ['negative', 'neutral', 'positive'][class + 1] AS row_name,
           correct / greatest(predictions, 1) AS "precision",
           correct / greatest(support, 1) AS recall,
           2 * correct / (support + predictions) AS f1, support
    FROM tallies
)
SELECT * FROM classes
UNION ALL
SELECT run_name, 'accuracy', sum(correct) / sum(support), sum(correct) / sum(support),
       sum(correct) / sum(support), sum(support)::BIGINT
FROM tallies GROUP BY run_name
UNION ALL
SELECT run_name, 'macro avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT
FROM classes GROUP BY run_name
UNION ALL
SELECT run_name, 'weighted avg', weighted_avg("precision", support), weighted_avg(recall, support),
       weighted_avg(f1, support), sum(support)::BIGINT
FROM classes GROUP BY run_name
