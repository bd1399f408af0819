-- Each run's nine class pairs, with their shares of the row, the column and the total.
WITH runs AS (
    SELECT run_name, unnest(range(9)) AS pair FROM (SELECT DISTINCT run_name FROM {{usable_scores}})
), cells AS (
    SELECT runs.run_name, pairs.label, predicted_label, count(score_id) AS row_count
    FROM runs
    JOIN {{class_pairs}} AS pairs ON pair = 3 * true_index + predicted_index
    LEFT JOIN {{usable_scores}} AS logged
        ON runs.run_name = logged.run_name AND pair = 3 * logged.label + predicted
    GROUP BY ALL
)
SELECT *,
       row_count / greatest(sum(row_count) OVER (PARTITION BY run_name, label), 1) AS share_of_true,
       row_count / greatest(sum(row_count) OVER (PARTITION BY run_name, predicted_label), 1)
           AS share_of_predicted,
       row_count / sum(row_count) OVER (PARTITION BY run_name) AS share_of_all
FROM cells
