-- Every comment's label, numbered by the sorted labels of the training split.
WITH classes AS (
    SELECT label, (row_number() OVER (ORDER BY label) - 1)::INT AS label_index
    FROM car_comments
    WHERE split = 'train' AND label IS NOT NULL
    GROUP BY label
)
SELECT comment_id,
       CASE WHEN comments.label IS NULL THEN 'missing'
            WHEN label_index IS NULL THEN 'unseen' ELSE 'ok' END AS status,
       label_index, classes.label AS decoded_label
FROM car_comments AS comments LEFT JOIN classes ON comments.label = classes.label
