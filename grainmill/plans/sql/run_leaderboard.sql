WITH runs AS (
    SELECT run_id, last(experiment ORDER BY logged_at, entry_id) AS experiment, min(logged_at) AS started_at
    FROM run_log
    GROUP BY run_id
), figures AS (
    SELECT run_id,
           max(finite_value) FILTER (entry_kind = 'metric' AND entry_key = 'accuracy') AS accuracy,
           max(finite_value) FILTER (entry_kind = 'metric' AND entry_key = 'precision') AS "precision",
           max(finite_value) FILTER (entry_kind = 'metric' AND entry_key = 'recall') AS recall,
           max(finite_value) FILTER (entry_kind = 'metric' AND entry_key = 'f1') AS f1,
           max(finite_value) FILTER (entry_kind = 'metric' AND entry_key = 'roc_auc') AS roc_auc,
           max(finite_value) FILTER (entry_kind = 'metric' AND entry_key = 'best_cv_accuracy') AS best_cv_accuracy,
           max(text_value) FILTER (entry_kind = 'tag' AND entry_key = 'best_family') AS best_family
    FROM {{_current_entries}}
    GROUP BY run_id
)
SELECT *, CASE WHEN accuracy IS NOT NULL THEN
              row_number() OVER (PARTITION BY experiment ORDER BY accuracy DESC NULLS LAST, started_at, run_id)
          END AS position
FROM runs JOIN figures USING (run_id)
