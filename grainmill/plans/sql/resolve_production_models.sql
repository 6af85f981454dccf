WITH current_events AS (
    SELECT * FROM registry_events
    QUALIFY row_number() OVER (PARTITION BY model_name, model_version ORDER BY event_at DESC, event_id DESC) = 1
), served AS (
    SELECT *, count(*) OVER (PARTITION BY model_name) AS live
    FROM current_events
    WHERE stage = 'Production'
    QUALIFY model_version = max(model_version) OVER (PARTITION BY model_name)
), accuracies AS (
    SELECT run_id, finite_value AS accuracy
    FROM {{_current_entries}}
    WHERE entry_kind = 'metric' AND entry_key = 'accuracy'
)
SELECT model_name, coalesce(live, 0) AS production_versions, model_version, run_id, bundle_id, accuracy,
       accuracy >= 0.92 AS meets_gate
FROM (SELECT DISTINCT model_name FROM registry_events)
LEFT JOIN served USING (model_name) LEFT JOIN accuracies USING (run_id)
