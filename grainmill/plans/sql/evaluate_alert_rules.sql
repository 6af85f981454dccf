WITH rates AS {{counter_rate}}, observations AS (
    SELECT 'HighPredictionErrorRate' AS alert, job, instance, tick, 'warning' AS severity, rate AS observed,
           round(rate, 9) > 0.1 AS breached, INTERVAL 2 MINUTE AS hold
    FROM rates
    WHERE metric = 'prediction_errors_total'
    UNION ALL
    SELECT 'InferenceTrafficDrop', job, instance, tick, 'info', rate, round(rate, 9) = 0, INTERVAL 5 MINUTE
    FROM rates
    WHERE metric = 'prediction_total'
    UNION ALL
    SELECT 'HighPredictionLatencyP95', job, '', tick, 'warning', p95, round(p95, 9) > 1, INTERVAL 2 MINUTE
    FROM {{histogram_p95}}
    WHERE p95 IS NOT NULL
    UNION ALL
    SELECT 'ExporterDown', job, instance, tick, 'critical', arg_max(sample_value, ts),
           round(arg_max(sample_value, ts), 9) = 0, INTERVAL 1 MINUTE
    FROM {{_reading_windows}}
    WHERE metric = 'up'
    GROUP BY job, instance, tick
), runs AS (
    SELECT *, epoch(tick) / 30 - row_number() OVER (PARTITION BY alert, job, instance, breached ORDER BY tick) AS run
    FROM observations
), starts AS (
    SELECT *, min(tick) FILTER (breached) OVER (PARTITION BY alert, job, instance, breached, run) AS active_since
    FROM runs
)
SELECT alert, job, instance, tick, severity, observed,
       CASE WHEN NOT breached THEN 'inactive' WHEN tick >= active_since + hold THEN 'firing' ELSE 'pending' END AS state,
       active_since
FROM starts
