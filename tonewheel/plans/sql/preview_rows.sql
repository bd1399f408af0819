-- The five comments with the lowest ids.
SELECT * FROM car_comments ORDER BY comment_id LIMIT 5
