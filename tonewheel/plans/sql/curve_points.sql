-- For each run, class and score: the positive and other rows at it, at or above it, and in all.
WITH scored AS (
    SELECT run_name, label, unnest([0, 1, 2]) AS class_index, unnest(scores) + 0 AS threshold
    FROM {{usable_scores}}
), tallies AS (
    SELECT run_name, class_index, threshold, count(*) FILTER (label = class_index) AS hits,
           count(*) FILTER (label <> class_index) AS misses
    FROM scored
    GROUP BY run_name, class_index, threshold
)
SELECT *, (sum(hits) OVER falling)::BIGINT AS true_positives,
       (sum(misses) OVER falling)::BIGINT AS false_positives,
       (sum(hits) OVER curve)::BIGINT AS positives, (sum(misses) OVER curve)::BIGINT AS negatives
FROM tallies
WINDOW curve AS (PARTITION BY run_name, class_index),
       falling AS (PARTITION BY run_name, class_index ORDER BY threshold DESC)
