-- The values of each car column with the first comment that holds each.
SELECT column_name, column_value, min(comment_id) AS first_comment_id
FROM {{car_cells}}
GROUP BY ALL
