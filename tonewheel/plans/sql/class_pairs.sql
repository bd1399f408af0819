-- The nine pairs of a true and a predicted class.
SELECT pair // 3 AS true_index, ['negative', 'neutral', 'positive'][pair // 3 + 1] AS label,
       pair % 3 AS predicted_index,
       ['negative', 'neutral', 'positive'][pair % 3 + 1] AS predicted_label
FROM range(9) AS pairs (pair)
