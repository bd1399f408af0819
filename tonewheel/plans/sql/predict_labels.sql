-- The published support vector model's margins and the class that they elect.
WITH biases AS (
    SELECT list(bias ORDER BY unit_no) AS bias FROM saved_units WHERE model_name = 'svm'
), margins AS (
    SELECT row_id,
           coalesce(sum(weight * svm_weights[1]), 0) + (SELECT bias[1] FROM biases) AS margin_01,
           coalesce(sum(weight * svm_weights[2]), 0) + (SELECT bias[2] FROM biases) AS margin_02,
           coalesce(sum(weight * svm_weights[3]), 0) + (SELECT bias[3] FROM biases) AS margin_12
    FROM {{published_weights}}
    GROUP BY row_id
)
SELECT *, CASE WHEN margin_01 <= 0 AND margin_12 > 0 THEN 'neutral'
               WHEN margin_02 <= 0 AND margin_12 <= 0 THEN 'positive'
               ELSE 'negative' END AS predicted_label
FROM margins
