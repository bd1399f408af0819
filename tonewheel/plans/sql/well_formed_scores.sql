-- Logged rows with three finite scores, and the position of the first largest.
SELECT *, (list_position(scores, list_max(scores)) - 1)::INT AS predicted
FROM class_scores
WHERE len(scores) = 3 AND isfinite(scores[1]) AND isfinite(scores[2]) AND isfinite(scores[3])
