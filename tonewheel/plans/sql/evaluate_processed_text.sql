-- The published logistic model's confusion matrix on the segmented validation comments.
WITH biases AS (
    SELECT list(bias ORDER BY unit_no) AS bias FROM saved_units WHERE model_name = 'logistic'
), scored AS (
    SELECT label AS truth, [
               coalesce(sum(weight * logistic_weights[1]), 0) + (SELECT bias[1] FROM biases),
               coalesce(sum(weight * logistic_weights[2]), 0) + (SELECT bias[2] FROM biases),
               coalesce(sum(weight * logistic_weights[3]), 0) + (SELECT bias[3] FROM biases)
           ] AS margins
    FROM {{published_weights}}
    WHERE split = 'val'
    GROUP BY row_id, label
)
SELECT label, predicted_label, count(truth) AS row_count
FROM {{class_pairs}}
LEFT JOIN scored ON truth = label AND list_position(margins, list_max(margins)) - 1 = predicted_index
GROUP BY label, predicted_label
