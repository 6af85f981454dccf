WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY run_id ORDER BY probability)
              + (count(*) OVER (PARTITION BY run_id, probability) - 1) / 2 AS midrank
    FROM {{_scored_examples}}
)
SELECT run_id, count(*) FILTER (is_positive) AS positives, count(*) FILTER (NOT is_positive) AS negatives,
       count(DISTINCT probability) AS distinct_scores,
       coalesce((sum(midrank) FILTER (is_positive) - positives * (positives + 1) / 2)
                / nullif(positives * negatives, 0), 'NaN') AS roc_auc
FROM ranked
GROUP BY run_id
