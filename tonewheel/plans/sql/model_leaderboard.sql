-- The runs, ranked on their latest scores for the comments that all of them scored.
WITH latest AS (
    SELECT * FROM {{usable_scores}}
    QUALIFY score_id = max(score_id) OVER (PARTITION BY run_name, comment_id)
), shared AS (
    SELECT * FROM latest
    QUALIFY count(*) OVER (PARTITION BY comment_id) = (SELECT count(DISTINCT run_name) FROM latest)
), tallies AS (
    SELECT run_name, count(*) FILTER (label = class) AS truths,
           count(*) FILTER (predicted = class) AS predictions,
           count(*) FILTER (label = predicted) AS correct
    FROM (SELECT *, unnest(list_distinct([label, predicted])) AS class FROM shared)
    GROUP BY run_name, class
)
SELECT run_name, sum(truths)::BIGINT AS row_count, sum(correct) / sum(truths) AS accuracy,
       avg(correct / greatest(predictions, 1)) AS macro_precision,
       avg(correct / greatest(truths, 1)) AS macro_recall,
       avg(2 * correct / (truths + predictions)) AS macro_f1,
       (row_number() OVER (ORDER BY round(macro_f1, 9) DESC, run_name))::INT AS place
FROM tallies
GROUP BY run_name
