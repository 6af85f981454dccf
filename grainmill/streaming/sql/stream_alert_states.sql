WITH in_time AS (
    SELECT * FROM metric_samples WHERE ingested_at <= ts + INTERVAL 10 MINUTE
), states AS (
    WITH metric_samples AS (SELECT * FROM in_time)
    SELECT * FROM {{evaluate_alert_rules}}
), earlier AS (
    SELECT alert, job, instance, tick + INTERVAL 30 SECOND AS tick, state FROM states
)
SELECT alert, job, instance, tick, coalesce(earlier.state, 'inactive') AS from_state,
       coalesce(states.state, 'inactive') AS to_state
FROM states FULL JOIN earlier USING (alert, job, instance, tick)
WHERE from_state <> to_state
