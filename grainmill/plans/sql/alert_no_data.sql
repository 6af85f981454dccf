WITH watched AS (
    SELECT job, instance, unnest(generate_series(min(pane), max(ts), INTERVAL 30 SECOND)) AS tick
    FROM {{_readings}}
    WHERE metric = 'up'
    GROUP BY job, instance
), needs AS (
    SELECT *
    FROM watched, (VALUES ('ExporterDown', 'up', 1), ('HighPredictionErrorRate', 'prediction_errors_total', 2))
                  rules(alert, metric, needed)
), blind AS (
    SELECT alert, job, instance, tick,
           epoch(tick) / 30 - row_number() OVER (PARTITION BY alert, job, instance ORDER BY tick) AS run
    FROM needs LEFT JOIN {{_reading_windows}} USING (job, instance, metric, tick)
    GROUP BY alert, job, instance, tick, needed
    HAVING count(ts) < needed
)
SELECT alert, job, instance, min(tick) AS first_tick, max(tick) AS last_tick, count(*) AS n_ticks
FROM blind
GROUP BY alert, job, instance, run
