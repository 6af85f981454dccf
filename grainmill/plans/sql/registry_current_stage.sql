SELECT model_name, model_version, last(stage ORDER BY event_at, event_id) AS stage,
       list(stage ORDER BY event_at DESC, event_id DESC)[2] AS previous_stage,
       last(run_id ORDER BY event_at, event_id) AS run_id, min(event_at) AS registered_at,
       max(event_at) AS changed_at, count(*) AS n_events,
       max(model_version) OVER (PARTITION BY model_name) + 1 AS next_version
FROM (SELECT DISTINCT * FROM registry_events)
GROUP BY model_name, model_version
