-- Comments per value of each car column, placed from the largest down.
SELECT column_name, column_value, count(*) AS row_count,
       (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, column_value))::INT
           AS place
FROM {{car_cells}}
WHERE column_value IS NOT NULL
GROUP BY column_name, column_value
