WITH scored AS (
    SELECT bundle_id, variety = predicted AS is_right, variety = classes[2] AS is_positive, s > 0 AS said_positive,
           rank() OVER (PARTITION BY bundle_id ORDER BY s) + (count(*) OVER (PARTITION BY bundle_id, s) - 1) / 2 AS midrank
    FROM {{_grain_scores}} SEMI JOIN {{_clean_grains}} USING (grain_id)
), counts AS (
    SELECT bundle_id, count(*) AS n, count(*) FILTER (is_right) / count(*) AS accuracy,
           count(*) FILTER (is_positive AND said_positive) AS tp, count(*) FILTER (is_positive) AS positives,
           count(*) FILTER (said_positive) AS claimed, sum(midrank) FILTER (is_positive) AS rank_sum
    FROM scored
    GROUP BY bundle_id
)
SELECT bundle_id, n, accuracy, coalesce(tp / nullif(claimed, 0), 0) AS "precision",
       coalesce(tp / nullif(positives, 0), 0) AS recall, coalesce(2 * tp / nullif(positives + claimed, 0), 0) AS f1,
       coalesce((rank_sum - positives * (positives + 1) / 2) / nullif(positives * (n - positives), 0), 'NaN') AS roc_auc,
       accuracy >= 0.92 AS passes_gate, row_number() OVER (ORDER BY accuracy DESC, bundle_id DESC)::INT AS position
FROM counts
