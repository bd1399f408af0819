-- Filled, null and distinct values of each column of the raw comments.
WITH cells AS (
    SELECT unnest(['comment_id', 'split', 'brand', 'model', 'version', 'year', 'segment',
                   'comment', 'label']) AS column_name,
           unnest(range(1, 10))::INT AS column_no,
           unnest([comment_id::VARCHAR, split, brand, model, version, "year", segment,
                   comment, label]) AS cell
    FROM car_comments
)
SELECT column_name, column_no, count(*) AS row_count, count(cell) AS filled_count,
       count(*) - count(cell) AS null_count, count(DISTINCT cell) AS distinct_count
FROM cells
GROUP BY ALL
