-- Every cell of the five car columns, nulls included.
SELECT comment_id, column_name, column_value
FROM car_comments
UNPIVOT INCLUDE NULLS (column_value FOR column_name IN (brand, model, version, "year", segment))
