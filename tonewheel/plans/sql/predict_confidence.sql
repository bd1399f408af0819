-- The validation comments with the boosted run's latest prediction.
WITH latest AS (
    SELECT comment_id, ['negative', 'neutral', 'positive'][predicted + 1] AS predicted_label,
           list_max(scores) AS confidence
    FROM {{well_formed_scores}}
    WHERE run_name = 'boosted'
    QUALIFY score_id = max(score_id) OVER (PARTITION BY comment_id)
)
SELECT comment_id, comment, label, predicted_label, confidence
FROM car_comments LEFT JOIN latest USING (comment_id)
WHERE split = 'val'
