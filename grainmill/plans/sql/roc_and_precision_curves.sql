WITH points AS (
    SELECT DISTINCT run_id, probability AS threshold,
           count(*) FILTER (is_positive) OVER falling AS tp, count(*) FILTER (NOT is_positive) OVER falling AS fp,
           count(*) FILTER (is_positive) OVER run AS positives, count(*) FILTER (NOT is_positive) OVER run AS negatives
    FROM {{_scored_examples}}
    WINDOW run AS (PARTITION BY run_id), falling AS (PARTITION BY run_id ORDER BY probability DESC)
)
SELECT run_id, threshold, tp, fp, tp / nullif(positives, 0) AS recall,
       fp / nullif(negatives, 0) AS false_positive_rate, tp / (tp + fp) AS "precision"
FROM points
