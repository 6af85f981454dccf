WITH candidates AS (
    SELECT *, coalesce(finite_value >= 0.92, false) AS promoted
    FROM {{_current_entries}} ANTI JOIN registry_events USING (run_id)
    WHERE entry_kind = 'metric' AND entry_key = 'accuracy' AND model_name IS NOT NULL
), highest AS (
    SELECT model_name, max(model_version) AS version FROM registry_events GROUP BY model_name
)
SELECT run_id, model_name, number_value AS accuracy, promoted,
       CASE WHEN promoted THEN
           coalesce(version, 0) + row_number() OVER (PARTITION BY model_name, promoted ORDER BY logged_at, entry_id)
       END AS model_version,
       CASE WHEN promoted THEN 'Production' END AS stage
FROM candidates LEFT JOIN highest USING (model_name)
