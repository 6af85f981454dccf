SELECT panel, job, instance, max(ts) AS ts, arg_max(sample_value, ts) AS panel_value
FROM {{_readings}}
JOIN (VALUES ('prediction_total', 'total_predictions'), ('model_probability_arvena', 'probability_arvena'),
             ('model_probability_toskal', 'probability_toskal')) panels(metric, panel) USING (metric)
GROUP BY panel, job, instance
UNION ALL
SELECT 'error_rate', job, instance, tick, rate FROM {{counter_rate}} WHERE metric = 'prediction_errors_total'
UNION ALL
SELECT 'latency_p95', job, '', tick, p95 FROM {{histogram_p95}} WHERE p95 IS NOT NULL
