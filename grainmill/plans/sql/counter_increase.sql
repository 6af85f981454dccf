WITH stepped AS (
    SELECT *, lag(sample_value) OVER (PARTITION BY job, instance, metric ORDER BY ts) AS previous,
           CASE WHEN sample_value < previous THEN sample_value ELSE sample_value - previous END AS increase
    FROM {{_readings}}
    WHERE metric IN ('prediction_total', 'prediction_errors_total')
)
SELECT job, instance, metric, ts, sample_value, increase, coalesce(sample_value < previous, false) AS is_reset,
       coalesce(sum(increase) OVER (PARTITION BY job, instance, metric ORDER BY ts), 0) AS total_increase
FROM stepped
