-- Class numbers for the runs that logged probabilities or one-hot rows.
WITH formed AS (
    SELECT score_id, predicted,
           bool_and(list_min(scores) >= 0 AND list_max(scores) <= 1) OVER run AND (
               bool_and(abs(scores[1] + scores[2] + scores[3] - 1) <= 0.00002) OVER run
               OR bool_and(list_has_all([0, 1]::DOUBLE[], scores)) OVER run
           ) AS passes
    FROM {{well_formed_scores}}
    WINDOW run AS (PARTITION BY run_name)
)
SELECT score_id, run_name,
       CASE WHEN passes THEN 'ok' WHEN NOT passes THEN 'not_probabilities' ELSE 'malformed' END
           AS status,
       CASE WHEN passes THEN predicted END AS predicted_index
FROM class_scores LEFT JOIN formed USING (score_id)
